WITH paths AS (
    SELECT session_id, list(coalesce(event, '(unknown)') ORDER BY step) AS path
    FROM session_events
    GROUP BY ALL
)
SELECT from_event, to_event, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS probability
FROM (SELECT session_id, unnest(['(start)'] || path) AS from_event, unnest(path || ['(end)']) AS to_event FROM paths)
GROUP BY from_event, to_event
