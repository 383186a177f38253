SELECT DISTINCT event_id, session_id, customer_id, event_timestamp, event, recipe_id, readable,
       received_at > event_timestamp + INTERVAL 1 HOUR AS is_late
FROM log_rows
