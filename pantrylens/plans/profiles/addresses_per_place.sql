SELECT city AS city_name, state AS state_abbr, count(*) AS addresses FROM address_rows GROUP BY ALL
