SELECT DISTINCT event_id, session_id, customer_id, event_timestamp, event_date, event, recipe_id,
       CASE WHEN NOT readable THEN 'bad_payload'
            WHEN event IS NULL THEN 'no_event'
            WHEN event_timestamp IS NULL THEN 'no_timestamp'
            WHEN session_id IS NULL THEN 'no_session' END AS reject_reason
FROM log_rows
