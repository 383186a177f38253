WITH RECURSIVE trips AS (
    SELECT a.supplier_id AS here, b.supplier_id AS there
    FROM located_suppliers a, located_suppliers b
    WHERE $miles <= 50
),
reachable AS (
    SELECT * FROM trips
    UNION
    SELECT r.here, t.there FROM reachable r JOIN trips t ON t.here = r.there
)
SELECT supplier_id, zone_id, count(*) OVER members AS zone_suppliers,
       count(DISTINCT city_id) OVER members AS zone_cities
FROM (SELECT here AS supplier_id, min(there) AS zone_id FROM reachable GROUP BY ALL)
JOIN located_suppliers USING (supplier_id)
WINDOW members AS (PARTITION BY zone_id)
