SELECT activity_date, avg_session_length_seconds FROM daily_traffic
