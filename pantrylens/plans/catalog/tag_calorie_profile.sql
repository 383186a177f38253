WITH totals AS (
    SELECT recipe_id, sum(calories)::BIGINT AS calories
    FROM ingredient_lines
    JOIN (SELECT head, max(calories) AS calories FROM foods WHERE head <> '' GROUP BY ALL) ON ingredient = head
    GROUP BY ALL
)
SELECT tag, count(*) AS recipes, avg(calories) AS avg_calories, median(calories) AS median_calories,
       max(calories) AS max_calories
FROM totals JOIN carried_tags USING (recipe_id)
WHERE calories IS NOT NULL
GROUP BY ALL
