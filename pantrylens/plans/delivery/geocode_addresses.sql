SELECT customer_id, customer_city, customer_state,
       (SELECT count(*) FROM entries e WHERE e.city = r.city AND e.state = r.state) AS match_count,
       city_id, lat, lon
FROM address_rows r LEFT JOIN places USING (city, state)
