WITH weeks AS (
    SELECT DISTINCT customer_id, date_trunc('week', event_timestamp)::DATE AS week
    FROM website_activity
    WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, surveyed) AS cohort_size
    FROM (
        SELECT customer_id, min(week) AS cohort_week,
               EXISTS (FROM customer_survey s WHERE is_active AND s.customer_id = w.customer_id) AS surveyed
        FROM weeks w
        GROUP BY customer_id
    )
)
SELECT cohort_week, surveyed, (week - cohort_week) // 7 AS week_offset, count(*) AS active_customers,
       cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (customer_id)
GROUP BY cohort_week, surveyed, week_offset, cohort_size
