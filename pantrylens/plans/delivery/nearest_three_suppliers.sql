SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY miles, supplier_id) AS supplier_rank,
       supplier_id, miles AS distance_in_miles
FROM (
    SELECT customer_id, supplier_id, min($miles) AS miles
    FROM located_addresses a, located_suppliers b
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY supplier_rank <= 3
