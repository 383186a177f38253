SELECT * FROM customer_data LEFT JOIN customer_address USING (customer_id)
