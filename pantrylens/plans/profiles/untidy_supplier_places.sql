SELECT * EXCLUDE (city, state), city AS cleaned_city, state AS cleaned_state
FROM supplier_rows
WHERE city <> upper(supplier_city) OR state <> upper(supplier_state)
