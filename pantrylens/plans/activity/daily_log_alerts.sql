WITH arrivals AS (SELECT DISTINCT *, received_at::DATE AS received_date FROM log_rows),
outcomes AS (
    SELECT received_date, 'bad_payload' AS check_name, NOT readable AS fails FROM arrivals
    UNION ALL SELECT received_date, 'no_session', session_id IS NULL FROM arrivals
    UNION ALL SELECT received_date, 'no_timestamp', event_timestamp IS NULL FROM arrivals
    UNION ALL SELECT received_date, 'late', received_at > event_timestamp + INTERVAL 1 HOUR FROM arrivals
    UNION ALL SELECT received_date, 'no_recipe', recipe_id IS NULL FROM arrivals WHERE event = 'view_recipe'
    UNION ALL SELECT received_date, 'unknown_recipe',
                     recipe_id IS NOT NULL AND recipe_id NOT IN (SELECT recipe_id FROM recipe)
              FROM arrivals WHERE event = 'view_recipe'
),
days AS (
    SELECT received_date, check_name, count(*) AS checked, count(*) FILTER (fails) AS failed
    FROM outcomes GROUP BY ALL
)
SELECT d.*, d.failed / d.checked AS fail_rate, sum(e.failed) / sum(e.checked) AS usual_rate,
       coalesce(d.failed >= 10 AND d.failed * sum(e.checked) > 3 * sum(e.failed) * d.checked, false) AS alert
FROM days d LEFT JOIN days e ON e.check_name = d.check_name AND d.received_date - e.received_date BETWEEN 1 AND 7
GROUP BY d.received_date, d.check_name, d.checked, d.failed
