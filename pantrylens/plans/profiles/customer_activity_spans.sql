SELECT customer_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM website_activity
GROUP BY ALL
