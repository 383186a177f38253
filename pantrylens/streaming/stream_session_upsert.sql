SELECT session_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS event_count, count(*) FILTER (event = 'search') AS searches,
       count(*) FILTER (event = 'view_recipe') AS recipe_views,
       last(recipe_id ORDER BY step) FILTER (event = 'view_recipe' AND recipe_id IS NOT NULL) AS last_recipe_id
FROM session_events
GROUP BY ALL
