SELECT *, round(grams)::BIGINT AS whole_grams
FROM (
    SELECT *, upper(trim(replace(typed, '"', ''), ' ')) AS head
    FROM (SELECT recipe_id, unnest(ingredients) AS typed FROM recipe)
)
LEFT JOIN (
    SELECT DISTINCT ON (qualified_head) qualified_head AS head, total_fat, fat AS grams
    FROM foods
    ORDER BY qualified_head, total_fat DESC NULLS LAST
) USING (head)
