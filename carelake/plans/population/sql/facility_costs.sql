SELECT rank, facility, total_encounters, avg_claim_cost, total_revenue
FROM facility_ranking
WHERE rank <= 8
