SELECT * FROM regular_visitors
