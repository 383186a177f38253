SELECT * FROM website_activity
WHERE session_id IS NULL AND customer_id IS NOT NULL OR event_timestamp > received_at
