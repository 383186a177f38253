WITH measured AS (
    SELECT customer_id, city, state,
           (SELECT $miles FROM places b WHERE b.city = 'CHICAGO' AND b.state = 'IL') AS chicago,
           (SELECT $miles FROM places b WHERE b.city = 'GARY' AND b.state = 'IN') AS gary
    FROM address_rows LEFT JOIN places a USING (city, state)
)
SELECT customer_id, city AS cleaned_city, state AS cleaned_state,
       round(chicago)::BIGINT AS chicago_distance_miles, round(gary)::BIGINT AS gary_distance_miles,
       CASE WHEN chicago <= gary THEN 'chicago' WHEN chicago > gary THEN 'gary' END AS nearer_anchor
FROM measured
