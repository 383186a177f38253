SELECT city AS cleaned_city, state AS cleaned_state, addresses, city_id, suggested_city, edits
FROM unknown_places LEFT JOIN place_repairs USING (city, state)
