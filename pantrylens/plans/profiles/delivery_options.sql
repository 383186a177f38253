SELECT a.city_id, addresses, b.city_id AS supplier_city_id, suppliers, $miles AS distance_in_miles
FROM (SELECT city_id, lat, lon, count(*) AS addresses FROM located_addresses GROUP BY ALL) a,
     (SELECT city_id, lat, lon, count(*) AS suppliers FROM located_suppliers GROUP BY ALL) b
WHERE distance_in_miles <= 50
