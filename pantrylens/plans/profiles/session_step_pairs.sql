SELECT session_id, count(*) FILTER (event = 'search') AS searches,
       count(*) FILTER (event = 'view_recipe') AS recipe_views, searches * recipe_views AS pairs
FROM log_rows
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING pairs > 0
