SELECT customer_id,
       count(DISTINCT supplier_id) FILTER (miles <= 25) AS within_25,
       count(DISTINCT supplier_id) FILTER (miles <= 50) AS within_50,
       count(DISTINCT supplier_id) FILTER (miles <= 100) AS within_100
FROM (
    SELECT customer_id, supplier_id, $miles AS miles
    FROM located_addresses a LEFT JOIN located_suppliers b ON true
)
WHERE customer_id IS NOT NULL
GROUP BY ALL
