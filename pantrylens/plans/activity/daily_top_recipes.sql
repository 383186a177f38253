SELECT event_date AS activity_date,
       row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, recipe_id) AS recipe_rank,
       recipe_id, recipe_name, count(*) AS recipe_views, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM view_rows LEFT JOIN recipe USING (recipe_id)
WHERE event_date IS NOT NULL
GROUP BY event_date, recipe_id, recipe_name
QUALIFY recipe_rank <= 10
