SELECT * FROM busiest_pairings
