WITH
entries AS (
    SELECT city_id, upper(trim(city_name, ' ')) AS city, upper(trim(state_abbr, ' ')) AS state, lat, lon
    FROM us_cities
),
places AS (
    SELECT * FROM entries
    WHERE city IS NOT NULL AND state IS NOT NULL
    QUALIFY city_id = min(city_id) OVER (PARTITION BY city, state)
),
located_places AS (SELECT * FROM places WHERE lat IS NOT NULL AND lon IS NOT NULL),
address_rows AS (
    SELECT *, upper(trim(customer_city, ' ')) AS city, upper(trim(customer_state, ' ')) AS state
    FROM customer_address
),
-- Addresses in the cities of the standing report.
regional_addresses AS (
    SELECT * FROM address_rows
    WHERE CASE state
        WHEN 'KY' THEN city IN ('CONCORD', 'GEORGETOWN', 'ASHLAND')
        WHEN 'CA' THEN city IN ('OAKLAND', 'PLEASANT_HILL')
        WHEN 'TX' THEN city IN ('ARLINGTON', 'BROWNSVILLE')
    END
),
supplier_rows AS (
    SELECT *, upper(trim(supplier_city, ' ')) AS city, upper(trim(supplier_state, ' ')) AS state
    FROM supplier_info
),
located_addresses AS (SELECT * FROM address_rows JOIN located_places USING (city, state)),
located_suppliers AS (SELECT * FROM supplier_rows JOIN located_places USING (city, state)),

-- Address rows with each gazetteer entry that they match as it is stored.
address_matches AS (
    SELECT customer_id, lat, lon
    FROM address_rows JOIN us_cities ON city = city_name AND state = state_abbr
),
supplier_offers AS (
    SELECT customer_id, supplier_id, min($miles) AS miles
    FROM address_matches a, supplier_info s, us_cities b
    WHERE customer_id IN (SELECT customer_id FROM customer_data)
      AND b.city_name = upper(s.supplier_city) AND b.state_abbr = upper(s.supplier_state)
    GROUP BY ALL
),
assignments AS (
    SELECT DISTINCT ON (customer_id) * FROM supplier_offers
    ORDER BY customer_id, miles NULLS LAST, supplier_id
),

likes AS (
    SELECT DISTINCT customer_id, upper(trim(tag_property, ' ')) AS tag
    FROM customer_survey JOIN recipe_tags USING (tag_id)
    WHERE is_active AND customer_id IS NOT NULL AND tag <> ''
),
carried_tags AS (
    SELECT DISTINCT recipe_id, upper(trim(element, ' ')) AS tag
    FROM (SELECT recipe_id, unnest(tag_list) AS element FROM recipe)
    WHERE tag <> ''
),
ingredient_lines AS (
    SELECT recipe_id, recipe_name, generate_subscripts(ingredients, 1) - 1 AS line_index,
           upper(trim(replace(unnest(ingredients), '"', ''), ' ')) AS ingredient
    FROM recipe
),
held_ingredients AS (
    SELECT DISTINCT recipe_id, ingredient FROM ingredient_lines WHERE ingredient <> ''
),
sized_ingredients AS (
    SELECT *, count(*) OVER (PARTITION BY recipe_id) AS size FROM held_ingredients
),
recipe_overlaps AS (
    SELECT a.recipe_id AS recipe_id_a, b.recipe_id AS recipe_id_b,
           count(*) AS shared, min(a.size + b.size) - count(*) AS combined
    FROM sized_ingredients a JOIN sized_ingredients b USING (ingredient)
    GROUP BY 1, 2
),
foods AS (
    SELECT *, upper(trim(split_part(ingredient_name, ',', 1), ' ')) AS head,
           CASE WHEN contains(ingredient_name, ',') THEN head
                WHEN ingredient_name IS NOT NULL THEN '' END AS qualified_head,
           trim(replace(total_fat, 'g', ''), ' ') AS digits,
           if(regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), digits, NULL)::DOUBLE AS fat
    FROM nutrition
),
-- The recipes of the standing report.
cookie_recipes AS (
    SELECT * FROM recipe
    WHERE recipe_name IN ('birthday cookie', 'a perfect sugar cookie', 'honey oatmeal raisin cookies',
                          'frosted lemon cookies', 'snickerdoodles cinnamon cookies')
),
named_totals AS (
    SELECT recipe_name, sum(calories)::BIGINT AS total_calories, sum(grams)::BIGINT AS total_fat
    FROM ingredient_lines JOIN (
        SELECT qualified_head AS ingredient, max(calories) AS calories,
               first(round(fat) ORDER BY total_fat DESC NULLS LAST) AS grams
        FROM foods
        GROUP BY ALL
    ) USING (ingredient)
    GROUP BY ALL
),

-- DuckDB counts edits in bytes, so wider letters are first swapped for unused one-byte letters.
alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide, 'abcdefghijklmnopqrstuvwxyz' AS spare
    FROM (SELECT unnest(string_split(city, '')) AS letter
          FROM (SELECT city FROM address_rows UNION SELECT city FROM entries
                UNION SELECT ingredient FROM ingredient_lines UNION SELECT head FROM foods))
    WHERE unicode(letter) > 127
),
unknown_places AS (
    SELECT city, state, count(*) AS addresses
    FROM address_rows ANTI JOIN entries USING (city, state)
    WHERE city <> '' AND state <> ''
    GROUP BY ALL
),
place_repairs AS (
    SELECT DISTINCT ON (u.city, state) u.city, state, city_id, e.city AS suggested_city,
           levenshtein(translate(u.city, wide, spare), translate(e.city, wide, spare)) AS edits
    FROM unknown_places u JOIN entries e USING (state), alphabet
    WHERE e.city <> '' AND edits <= 2
    ORDER BY u.city, state, edits, city_id
),

payloads AS (
    SELECT *, if(json_valid(event_details), event_details, NULL) AS document,
           coalesce(json_type(document) = 'OBJECT'
                    AND len(json_keys(document)) = len(list_distinct(json_keys(document))), false) AS readable,
           if(readable, document, NULL) AS body
    FROM website_activity
),
log_rows AS (
    SELECT * EXCLUDE (document, body), event_timestamp::DATE AS event_date,
           body ->> 'event' AS event, body ->> 'recipe_id' AS recipe_id,
           body ->> 'terms' AS terms, body ->> 'device' AS device
    FROM payloads
),
numbered_rows AS (
    SELECT *, row_number() OVER (
        PARTITION BY session_id ORDER BY event_timestamp NULLS LAST, event_id
    ) AS step
    FROM log_rows
),
-- Events that have a session and a time, each once.
session_events AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS step
    FROM (SELECT DISTINCT * FROM log_rows WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL)
),
view_rows AS (SELECT * FROM log_rows WHERE event = 'view_recipe' AND recipe_id IS NOT NULL),
view_successions AS (
    SELECT session_id, recipe_id,
           lead(recipe_id) OVER (PARTITION BY session_id ORDER BY step) AS next_recipe_id
    FROM session_events
    WHERE event = 'view_recipe' AND recipe_id IS NOT NULL
),
session_facts AS (
    SELECT session_id, min(event_timestamp) AS opened, max(event_timestamp) AS closed,
           date_diff('second', date_trunc('second', opened), date_trunc('second', closed)) AS length_seconds,
           min(step) FILTER (event = 'view_recipe') AS first_view,
           min(step) FILTER (event = 'search') AS first_search,
           min(event_date) FILTER (event = 'view_recipe') AS view_date
    FROM numbered_rows
    GROUP BY session_id
),
daily_gaps AS (
    SELECT view_date AS activity_date, avg(first_view - first_search) AS avg_search_count
    FROM session_facts
    WHERE session_id IS NOT NULL AND first_view - first_search IS NOT NULL
    GROUP BY ALL
),
daily_leaders AS (
    SELECT DISTINCT ON (event_date)
           event_date AS activity_date, recipe_id AS most_viewed_recipe_id, count(*) AS recipe_views
    FROM log_rows
    WHERE event = 'view_recipe' AND event_date IS NOT NULL
    GROUP BY event_date, recipe_id
    ORDER BY event_date, recipe_views DESC, recipe_id NULLS LAST
),
daily_traffic AS (
    SELECT * EXCLUDE (recipe_views)
    FROM (
        SELECT opened::DATE AS activity_date, count(*) AS total_unique_sessions,
               avg(length_seconds) AS avg_session_length_seconds
        FROM session_facts
        GROUP BY ALL
    )
    LEFT JOIN daily_gaps USING (activity_date)
    LEFT JOIN daily_leaders USING (activity_date)
)
