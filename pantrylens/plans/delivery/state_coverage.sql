SELECT grouping(state) = 1 AS is_total, state, count(*) AS addresses, count(city_id) AS located,
       count(*) FILTER (miles <= 50) AS within_50, median(miles) AS median_miles, max(miles) AS max_miles
FROM (
    SELECT state, city_id, (SELECT min($miles) FROM located_suppliers b) AS miles
    FROM address_rows LEFT JOIN located_places a USING (city, state)
)
GROUP BY ROLLUP (state)
