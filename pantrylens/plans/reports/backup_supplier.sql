WITH sites AS (
    SELECT *, supplier_city || ', ' || supplier_state AS label
    FROM supplier_rows JOIN entries USING (city, state)
)
SELECT a.supplier_id, a.supplier_name, a.label AS location_main, b.label AS location_backup,
       round($miles)::BIGINT AS travel_miles
FROM sites a, sites b
WHERE $miles > 0
QUALIFY rank() OVER (PARTITION BY a.supplier_id ORDER BY $miles) = 1
