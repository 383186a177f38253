SELECT customer_id, customer_city, trim(customer_city, ' ') AS trimmed,
       upper(customer_city) AS upper_cased, city AS join_key
FROM address_rows
