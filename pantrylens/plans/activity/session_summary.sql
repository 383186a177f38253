SELECT session_id, opened AS session_start, closed AS session_end, length_seconds,
       first(customer_id ORDER BY customer_id IS NULL, step) AS customer_id,
       first(event ORDER BY step) AS entry_event, last(event ORDER BY step) AS exit_event,
       count(*) AS event_count, count(*) FILTER (event = 'search') AS searches,
       count(*) FILTER (event = 'view_recipe') AS recipe_views
FROM (SELECT r.*, opened, closed, length_seconds
      FROM numbered_rows r JOIN session_facts s ON r.session_id IS NOT DISTINCT FROM s.session_id)
GROUP BY 1, 2, 3, 4
