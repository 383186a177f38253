WITH judged AS (
    SELECT DISTINCT event_id, customer_id,
           EXISTS (FROM likes l JOIN carried_tags c USING (tag)
                   WHERE l.customer_id = v.customer_id AND c.recipe_id = v.recipe_id) AS fits
    FROM view_rows v SEMI JOIN recipe USING (recipe_id)
)
SELECT customer_id, count(event_id) AS recipe_views, count(*) FILTER (fits) AS matching_views,
       matching_views / nullif(recipe_views, 0) AS match_rate
FROM (SELECT DISTINCT customer_id FROM likes) LEFT JOIN judged USING (customer_id)
GROUP BY customer_id
