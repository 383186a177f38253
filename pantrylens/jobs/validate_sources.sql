WITH checked(table_name, id, whole_row, orphan, unusable) AS (
    SELECT 'customer_data', customer_id::VARCHAR, to_json(t), false, false FROM customer_data t
    UNION ALL
    SELECT 'customer_address', customer_id::VARCHAR, to_json(t),
           customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_data),
           NOT EXISTS (FROM entries e WHERE e.city = t.city AND e.state = t.state)
    FROM address_rows t
    UNION ALL
    SELECT 'customer_survey', customer_id::VARCHAR, to_json(t),
           customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_data)
           OR tag_id IS NOT NULL AND tag_id NOT IN (SELECT tag_id FROM recipe_tags), false
    FROM customer_survey t
    UNION ALL
    SELECT 'supplier_info', supplier_id::VARCHAR, to_json(t), false,
           NOT EXISTS (FROM entries e WHERE e.city = t.city AND e.state = t.state)
    FROM supplier_rows t
    UNION ALL
    SELECT 'us_cities', city_id::VARCHAR, to_json(t), false, (city_name || state_abbr || lat || lon) IS NULL
    FROM us_cities t
    UNION ALL
    SELECT 'recipe_tags', tag_id::VARCHAR, to_json(t), false, false FROM recipe_tags t
    UNION ALL
    SELECT 'recipe', recipe_id, to_json(t), false, coalesce(len(ingredients), 0) = 0 FROM recipe t
    UNION ALL
    SELECT 'nutrition', id::VARCHAR, to_json(t), false, fat IS NULL FROM foods t
    UNION ALL
    SELECT 'website_activity', event_id::VARCHAR, to_json(t),
           customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_data),
           session_id IS NULL OR event_timestamp IS NULL OR NOT readable
    FROM payloads t
)
SELECT table_name, count(whole_row) AS row_count, count(whole_row) - count(id) AS null_ids,
       count(whole_row) - count(DISTINCT whole_row) AS repeated_rows,
       count(*) FILTER (orphan) AS orphan_rows, count(*) FILTER (unusable) AS unusable_rows
FROM unnest(['customer_data', 'customer_address', 'customer_survey', 'supplier_info', 'us_cities',
             'recipe_tags', 'recipe', 'nutrition', 'website_activity']) names(table_name)
LEFT JOIN checked USING (table_name)
GROUP BY ALL
