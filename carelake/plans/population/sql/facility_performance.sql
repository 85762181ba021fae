SELECT 'visits' AS ranked_by, * FROM facility_ranking WHERE rank <= 10
UNION ALL
SELECT 'revenue', * REPLACE ((row_number() OVER by_revenue)::INTEGER AS rank)
FROM facility_ranking
WINDOW by_revenue AS (ORDER BY total_revenue DESC, facility)
QUALIFY row_number() OVER by_revenue <= 10
