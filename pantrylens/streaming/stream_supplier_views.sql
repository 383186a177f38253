SELECT event_date AS activity_date, supplier_id, count(*) AS recipe_views, count(DISTINCT customer_id) AS customers
FROM view_rows LEFT JOIN assignments USING (customer_id)
WHERE event_date IS NOT NULL
GROUP BY ALL
