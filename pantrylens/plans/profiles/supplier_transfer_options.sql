WITH ends AS (SELECT DISTINCT city_id, lat, lon FROM located_suppliers)
SELECT a.city_id AS from_city_id, b.city_id AS to_city_id, $miles AS distance_in_miles
FROM ends a, ends b
WHERE distance_in_miles <= 50
