WITH pauses AS (
    SELECT *, epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER (PARTITION BY session_id ORDER BY step) AS pause
    FROM session_events
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800e6) OVER (PARTITION BY session_id ORDER BY step) AS visit_number
    FROM pauses
)
SELECT session_id, visit_number, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
       date_diff('second', date_trunc('second', visit_start), date_trunc('second', visit_end)) AS length_seconds,
       count(*) AS event_count
FROM numbered
GROUP BY session_id, visit_number
