SELECT customer_id, a.city_id, $miles AS hub_distance_miles, round(hub_distance_miles)::BIGINT AS whole_miles
FROM address_rows
JOIN us_cities a ON city = a.city_name AND state = a.state_abbr
LEFT JOIN (FROM us_cities WHERE city_name = 'CHICAGO' AND state_abbr = 'IL') b ON true
