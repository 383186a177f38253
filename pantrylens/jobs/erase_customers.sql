WITH erased AS (
    SELECT customer_id FROM customer_data WHERE ends_with(upper(trim(email, ' ')), '@INBOX.TEST')
),
-- The customer behind each row of each stored table.
stored AS (
    SELECT 'customer_data' AS table_name, customer_id FROM customer_data
    UNION ALL SELECT 'customer_address', customer_id FROM customer_address
    UNION ALL SELECT 'customer_survey', customer_id FROM customer_survey
    UNION ALL SELECT 'website_activity', customer_id FROM website_activity
    UNION ALL SELECT 'nearest_supplier', customer_id FROM assignments
    UNION ALL SELECT DISTINCT 'preference_recommendation', customer_id
              FROM address_matches JOIN customer_survey USING (customer_id)
              JOIN recipe_tags USING (tag_id) JOIN customer_data USING (customer_id)
    UNION ALL SELECT 'affected_customers', customer_id
              FROM regional_addresses LEFT JOIN entries USING (city, state),
              (FROM us_cities WHERE city_name = 'CHICAGO' AND state_abbr = 'IL'),
              (FROM us_cities WHERE city_name = 'GARY' AND state_abbr = 'IN')
),
marked AS (SELECT *, coalesce(customer_id IN (FROM erased), false) AS gone FROM stored)
SELECT table_name, count(gone) AS rows_before, count(*) FILTER (gone) AS rows_erased,
       count(gone) FILTER (NOT gone OR table_name = 'website_activity') AS rows_after,
       if(table_name = 'affected_customers', NULL, count(DISTINCT customer_id) FILTER (NOT gone)) AS customers_after
FROM unnest(['customer_data', 'customer_address', 'customer_survey', 'website_activity', 'nearest_supplier',
             'preference_recommendation', 'affected_customers']) AS names (table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
