SELECT customer_id, customer_city, customer_state, city AS city_name, state AS state_abbr
FROM regional_addresses
