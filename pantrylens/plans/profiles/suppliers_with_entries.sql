SELECT * FROM supplier_info, us_cities
WHERE city_name = upper(supplier_city) AND state_abbr = upper(supplier_state)
