WITH RECURSIVE chains AS (
    SELECT home_recipe_id, [home_recipe_id] AS chain
    FROM home_recipe r
    WHERE NOT EXISTS (FROM home_recipe p WHERE p.home_recipe_id = r.based_on_id)
    UNION ALL
    SELECT r.home_recipe_id, list_append(chain, r.home_recipe_id)
    FROM chains c JOIN home_recipe r ON r.based_on_id = c.home_recipe_id
), families AS (
    SELECT home_recipe_id, count(*) - 1 AS descendants
    FROM (SELECT unnest(chain) AS home_recipe_id FROM chains)
    GROUP BY ALL
), sets AS (
    SELECT home_recipe_id, list_distinct(
        [nullif(upper(trim(replace(name, '"', ''), ' ')), '') FOR name IN coalesce(ingredients, [])]) AS held
    FROM home_recipe
)
SELECT own.home_recipe_id, chain[1] AS original_id, len(chain) - 1 AS generation, descendants,
       if(chain IS NULL, NULL, len(list_intersect(own.held, original.held))
           / nullif(len(list_distinct(own.held || original.held)), 0)) AS similarity
FROM sets own
LEFT JOIN chains USING (home_recipe_id)
LEFT JOIN families USING (home_recipe_id)
LEFT JOIN sets original ON original.home_recipe_id = chain[1]
