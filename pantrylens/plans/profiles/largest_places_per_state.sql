SELECT city AS city_name, state AS state_abbr, count(*) AS addresses,
       row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city NULLS LAST) AS place_rank
FROM address_rows
GROUP BY city, state
QUALIFY place_rank <= 3
