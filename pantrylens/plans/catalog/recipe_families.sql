WITH RECURSIVE links AS MATERIALIZED (FROM recipe_overlaps WHERE 5 * shared >= 4 * combined),
reachable AS (
    SELECT recipe_id, recipe_id AS relative FROM recipe
    UNION
    SELECT recipe_id, recipe_id_b FROM reachable JOIN links ON recipe_id_a = relative
)
SELECT recipe_id, min(relative) AS family_id, count(*) AS family_size FROM reachable GROUP BY ALL
