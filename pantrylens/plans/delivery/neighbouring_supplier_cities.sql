WITH ends AS (SELECT DISTINCT city_id, lat, lon FROM located_suppliers)
SELECT a.city_id, b.city_id AS neighbour_city_id, $miles AS distance_in_miles
FROM ends a, ends b
WHERE distance_in_miles > 0
QUALIFY rank() OVER (PARTITION BY a.city_id ORDER BY distance_in_miles) = 1
