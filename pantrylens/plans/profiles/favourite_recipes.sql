SELECT DISTINCT ON (customer_id) customer_id, recipe_id, count(*) AS recipe_views
FROM view_rows
WHERE customer_id IS NOT NULL
GROUP BY customer_id, recipe_id
ORDER BY customer_id, recipe_views DESC, recipe_id
