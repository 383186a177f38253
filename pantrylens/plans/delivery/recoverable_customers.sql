SELECT DISTINCT ON (customer_id)
       customer_id, a.city_id, suggested_city, edits, supplier_id, $miles AS distance_in_miles
FROM customer_data
ANTI JOIN located_addresses USING (customer_id)
JOIN address_rows USING (customer_id)
JOIN place_repairs USING (city, state)
JOIN located_places a USING (city_id), located_suppliers b
ORDER BY customer_id, edits, distance_in_miles, a.city_id, supplier_id
