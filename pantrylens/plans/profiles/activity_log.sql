SELECT * FROM website_activity
