SELECT event_date AS activity_date,
       count(*) FILTER (event = 'pageview') AS "pageview",
       count(*) FILTER (event = 'search') AS "search",
       count(*) FILTER (event = 'view_recipe') AS "view_recipe",
       count(*) FILTER (event = 'save_recipe') AS "save_recipe",
       count(*) FILTER (event = 'error') AS "error"
FROM log_rows
GROUP BY ALL
