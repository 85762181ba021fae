SELECT * FROM daily_loads
