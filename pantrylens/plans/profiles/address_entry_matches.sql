SELECT customer_id, customer_city, customer_state, city_id
FROM address_rows JOIN us_cities ON city = city_name AND state = state_abbr
