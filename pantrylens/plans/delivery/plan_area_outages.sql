WITH areas AS (
    SELECT state AS area_id, city, state
    FROM (VALUES ('KY', 'CONCORD'), ('KY', 'GEORGETOWN'), ('KY', 'ASHLAND'), ('CA', 'OAKLAND'),
                 ('CA', 'PLEASANT_HILL'), ('TX', 'ARLINGTON'), ('TX', 'BROWNSVILLE')) listed(state, city)
), affected AS (
    SELECT area_id, customer_id, count(*) AS addresses
    FROM address_rows JOIN areas USING (city, state)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), offers AS (
    SELECT DISTINCT ON (area_id, customer_id) area_id, customer_id, supplier_id, $miles AS miles
    FROM (FROM located_addresses JOIN areas USING (city, state)) a, located_suppliers b
    WHERE NOT EXISTS (FROM areas c WHERE (c.area_id, c.city, c.state) = (a.area_id, b.city, b.state))
    ORDER BY area_id, customer_id, miles, supplier_id
)
SELECT area_id, customer_id, addresses,
       (SELECT nullif(count(*), 0) FROM customer_survey s
        WHERE s.is_active AND s.customer_id = affected.customer_id) AS food_pref_count,
       supplier_id, miles AS distance_in_miles
FROM affected LEFT JOIN offers USING (area_id, customer_id)
