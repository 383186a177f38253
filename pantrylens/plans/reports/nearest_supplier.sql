SELECT c.*, supplier_id, supplier_name, miles AS distance_in_miles
FROM assignments JOIN customer_data c USING (customer_id) JOIN supplier_info USING (supplier_id)
