SELECT c.*, nullif(count(*) FILTER (is_active), 0) AS food_pref_count
FROM customer_data c LEFT JOIN customer_survey USING (customer_id)
GROUP BY ALL
