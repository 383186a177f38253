SELECT * FROM customer_survey WHERE is_active
