SELECT * FROM daily_leaders
