SELECT opened::DATE AS activity_date, session_id, length_seconds,
       avg(length_seconds) OVER (PARTITION BY opened::DATE) AS mean_seconds
FROM session_facts
QUALIFY length_seconds > mean_seconds
