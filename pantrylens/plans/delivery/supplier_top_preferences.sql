SELECT supplier_id,
       row_number() OVER (PARTITION BY supplier_id ORDER BY customers DESC, tag) AS tag_rank,
       tag, customers,
       customers / (SELECT count(*) FROM assignments s WHERE s.supplier_id = f.supplier_id) AS share
FROM (
    SELECT supplier_id, tag, count(*) AS customers
    FROM assignments JOIN likes USING (customer_id)
    GROUP BY ALL
) f
QUALIFY tag_rank <= 5
