SELECT supplier_id, date_trunc('week', event_date)::DATE AS week_start, ingredient,
       count(DISTINCT event_id) AS recipe_views, count(DISTINCT customer_id) AS customers
FROM view_rows JOIN assignments USING (customer_id) JOIN held_ingredients USING (recipe_id)
WHERE event_date IS NOT NULL
GROUP BY ALL
