SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, recipe_id) AS recipe_rank,
       recipe_id, count(*) AS recipe_views
FROM (
    SELECT recipe_id, time_bucket(INTERVAL 30 MINUTE, event_timestamp) - to_minutes(unnest([0, 30])) AS window_start
    FROM view_rows
    WHERE received_at <= event_timestamp + INTERVAL 1 HOUR
)
GROUP BY window_start, recipe_id
QUALIFY recipe_rank <= 3
