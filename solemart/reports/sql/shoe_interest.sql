-- uses: mart_search_interest
SELECT row_number() OVER (ORDER BY point_date, interest_key) AS position, point_date, interest
FROM fact_search_interest
WHERE shoe_key = (
    SELECT shoe_key FROM mart_search_interest
    GROUP BY shoe_key, search_term ORDER BY count(*) DESC, search_term LIMIT 1
)
