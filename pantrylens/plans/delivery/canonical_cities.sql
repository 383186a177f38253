SELECT city AS city_name, state AS state_abbr, p.city_id, p.lat, p.lon,
       count(DISTINCT a.city_id) AS entries, max($miles) AS spread_miles
FROM places p JOIN entries a USING (city, state) JOIN entries b USING (city, state)
GROUP BY ALL
