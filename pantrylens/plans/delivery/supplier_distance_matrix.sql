WITH ends AS (SELECT city_id, lat, lon, count(*) AS suppliers FROM located_suppliers GROUP BY ALL)
SELECT a.city_id AS from_city_id, b.city_id AS to_city_id,
       a.suppliers AS from_suppliers, b.suppliers AS to_suppliers, $miles AS distance_in_miles
FROM ends a, ends b
