WITH remaining AS (
    SELECT o.* FROM supplier_offers o JOIN supplier_info USING (supplier_id)
    WHERE upper(supplier_state) NOT IN ('KY', 'CA', 'TX')
)
SELECT DISTINCT ON (customer_id)
       customer_id, s.supplier_id AS previous_supplier_id, r.supplier_id, r.miles AS distance_in_miles,
       r.supplier_id IS DISTINCT FROM s.supplier_id AS moved
FROM assignments s LEFT JOIN remaining r USING (customer_id)
ORDER BY customer_id, r.miles NULLS LAST, r.supplier_id
