SELECT customer_id, preference_count, liked[1] AS preference_1, liked[2] AS preference_2, liked[3] AS preference_3
FROM (
    SELECT customer_id, count(tag) AS preference_count, list(tag ORDER BY tag) AS liked
    FROM customer_data LEFT JOIN likes USING (customer_id)
    GROUP BY ALL
)
