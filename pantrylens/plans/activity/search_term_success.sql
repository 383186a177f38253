SELECT term, count(*) AS searches, count(*) FILTER (outcome = 'view_recipe') AS viewed,
       count(*) FILTER (outcome = 'search') AS retyped, count(*) FILTER (outcome IS NULL) AS abandoned,
       viewed / searches AS success_rate
FROM (
    SELECT event, upper(trim(terms, ' ')) AS term, lead(event) OVER (PARTITION BY session_id ORDER BY step) AS outcome
    FROM session_events
    WHERE event IN ('search', 'view_recipe')
)
WHERE event = 'search' AND term <> ''
GROUP BY term
