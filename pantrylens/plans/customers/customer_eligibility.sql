WITH counted AS (
    SELECT customer_id,
           (SELECT count(*) FROM customer_address r WHERE r.customer_id = c.customer_id) AS addresses,
           (SELECT count(*) FROM address_rows r SEMI JOIN us_cities ON city = city_name AND state = state_abbr
            WHERE r.customer_id = c.customer_id) AS matched_addresses,
           (SELECT count(*) FROM customer_survey s JOIN recipe_tags USING (tag_id)
            WHERE s.customer_id = c.customer_id) AS answers
    FROM (
        SELECT customer_id FROM customer_data
        UNION SELECT customer_id FROM customer_address
        UNION SELECT customer_id FROM customer_survey
    ) c
    WHERE customer_id IS NOT NULL
)
SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_data) THEN 'no_profile'
               WHEN addresses = 0 THEN 'no_address'
               WHEN matched_addresses = 0 THEN 'unknown_city'
               WHEN answers = 0 THEN 'no_survey'
               ELSE 'eligible' END AS status
FROM counted
