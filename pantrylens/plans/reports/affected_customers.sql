SELECT first_name || ' ' || last_name AS customer_name, city AS cleaned_city, state AS cleaned_state,
       (SELECT nullif(count(*), 0) FROM customer_survey s
        WHERE s.is_active AND s.customer_id = r.customer_id) AS food_pref_count,
       chicago_distance_miles, gary_distance_miles
FROM regional_addresses r
LEFT JOIN customer_data USING (customer_id)
LEFT JOIN entries a USING (city, state),
LATERAL (SELECT round($miles)::BIGINT AS chicago_distance_miles
         FROM us_cities b WHERE b.city_name = 'CHICAGO' AND b.state_abbr = 'IL'),
LATERAL (SELECT round($miles)::BIGINT AS gary_distance_miles
         FROM us_cities b WHERE b.city_name = 'GARY' AND b.state_abbr = 'IN')
