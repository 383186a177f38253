SELECT DISTINCT ON (s.supplier_id)
       s.supplier_id, b.supplier_id AS backup_supplier_id, $miles AS distance_in_miles
FROM supplier_info s
LEFT JOIN located_suppliers a USING (supplier_id)
LEFT JOIN located_suppliers b ON b.supplier_id <> a.supplier_id
ORDER BY s.supplier_id, distance_in_miles, b.supplier_id
