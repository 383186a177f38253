WITH wishes AS (SELECT * FROM likes QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY tag) <= 3),
hits AS (
    SELECT customer_id, recipe_id, count(*) AS matched FROM wishes JOIN carried_tags USING (tag) GROUP BY ALL
)
SELECT DISTINCT ON (customer_id) customer_id, preferences, coalesce(matched, 0) AS matched, recipe_id, recipe_name
FROM (SELECT customer_id, count(*) AS preferences FROM wishes GROUP BY ALL)
LEFT JOIN hits USING (customer_id)
LEFT JOIN recipe USING (recipe_id)
ORDER BY customer_id, matched DESC, recipe_name NULLS LAST, recipe_id
