SELECT activity_date, total_unique_sessions FROM daily_traffic
