SELECT customer_id, first_name || ' ' || last_name AS customer_name, email FROM customer_data
