SELECT * FROM daily_gaps
