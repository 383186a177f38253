WITH searches AS (
    SELECT *, min(step) FILTER (event = 'search') OVER (PARTITION BY session_id) AS search_step
    FROM session_events
),
views AS (
    SELECT *, min(step) FILTER (event = 'view_recipe' AND step > search_step) OVER (PARTITION BY session_id) AS view_step
    FROM searches
),
reached AS (
    SELECT session_id, search_step, view_step, min(event_date) AS activity_date,
           min(step) FILTER (event = 'save_recipe' AND step > view_step) AS save_step
    FROM views
    GROUP BY ALL
)
SELECT activity_date, count(*) AS sessions, count(search_step) AS searched, count(view_step) AS viewed,
       count(save_step) AS saved, viewed / nullif(searched, 0) AS view_rate
FROM reached
GROUP BY activity_date
