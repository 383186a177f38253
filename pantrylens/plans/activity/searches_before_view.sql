SELECT view_date, count(*) AS sessions, count(*) FILTER (n = 0) AS view_first_sessions,
       avg(n) AS avg_searches, max(n) AS max_searches
FROM (
    SELECT session_id, view_date, count(*) FILTER (event = 'search' AND step < first_view) AS n
    FROM session_facts JOIN numbered_rows USING (session_id)
    WHERE first_view IS NOT NULL AND first_search IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
