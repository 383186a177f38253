WITH spans AS (SELECT * FROM session_facts WHERE session_id IS NOT NULL AND opened IS NOT NULL),
starts AS (
    SELECT s.session_id, s.opened, count(*) AS concurrent
    FROM spans s JOIN spans o ON s.opened BETWEEN o.opened AND o.closed
    GROUP BY ALL
)
SELECT opened::DATE AS activity_date, count(*) AS sessions_started, max(concurrent) AS peak_sessions,
       first(opened ORDER BY concurrent DESC, opened) AS peak_at
FROM starts
GROUP BY ALL
