SELECT DISTINCT ON (a.city_id)
       a.city_id, 1::BIGINT AS supplier_rank, supplier_id, $miles AS distance_in_miles
FROM located_places a, located_suppliers b
ORDER BY a.city_id, distance_in_miles, supplier_id
