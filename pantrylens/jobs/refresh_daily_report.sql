SELECT * FROM daily_traffic
