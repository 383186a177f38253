SELECT supplier_id, count(customer_id) AS customers, avg(miles) AS avg_miles,
       avg(fallback) AS avg_fallback_miles, max(fallback) AS max_fallback_miles
FROM supplier_info LEFT JOIN (
    SELECT *, (SELECT min(o.miles) FROM supplier_offers o
               WHERE o.customer_id = s.customer_id AND o.supplier_id <> s.supplier_id) AS fallback
    FROM assignments s
) USING (supplier_id)
GROUP BY ALL
