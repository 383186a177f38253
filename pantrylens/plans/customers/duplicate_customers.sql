WITH RECURSIVE traits AS (
    SELECT customer_id, [upper(trim(email, ' '))] AS trait FROM customer_data WHERE contains(email, '@')
    UNION
    SELECT customer_id, [upper(trim(first_name, ' ')), upper(trim(last_name, ' ')), city, state]
    FROM customer_data JOIN address_rows USING (customer_id)
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND city <> '' AND state <> ''
),
links AS (SELECT a.customer_id AS here, b.customer_id AS there FROM traits a JOIN traits b USING (trait)),
reachable AS (
    SELECT customer_id AS here, customer_id AS there FROM customer_data
    UNION
    SELECT r.here, l.there FROM reachable r JOIN links l ON l.here = r.there
)
SELECT here AS customer_id, min(there) AS person_id, count(*) AS accounts FROM reachable GROUP BY ALL
