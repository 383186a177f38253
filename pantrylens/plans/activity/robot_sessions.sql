SELECT session_id, max(burst) AS peak_burst, min(event_timestamp) FILTER (burst >= 30) AS first_flagged_at,
       count(*) AS event_count
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY session_id ORDER BY epoch_us(event_timestamp) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS burst
    FROM session_events
)
GROUP BY ALL
HAVING peak_burst >= 30
