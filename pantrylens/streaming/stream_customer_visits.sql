WITH pauses AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER history + INTERVAL 30 MINUTE AS paused
    FROM (SELECT DISTINCT * FROM website_activity WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL)
    WINDOW history AS (PARTITION BY customer_id ORDER BY event_timestamp)
)
SELECT customer_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
       count(*) AS event_count, count(DISTINCT session_id) AS sessions
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS visit FROM pauses)
GROUP BY customer_id, visit
