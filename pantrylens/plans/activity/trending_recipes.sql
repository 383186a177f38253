WITH days AS (
    SELECT event_date, recipe_id, count(*) AS recipe_views FROM view_rows WHERE event_date IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT d.*, coalesce(sum(p.recipe_views), 0)::BIGINT AS prior_views
    FROM days d LEFT JOIN days p ON p.recipe_id = d.recipe_id AND d.event_date - p.event_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT event_date AS activity_date,
       row_number() OVER (PARTITION BY event_date ORDER BY 7 * recipe_views - prior_views DESC, recipe_id) AS trend_rank,
       recipe_id, recipe_views, prior_views
FROM compared
WHERE 7 * recipe_views > prior_views
QUALIFY trend_rank <= 10
