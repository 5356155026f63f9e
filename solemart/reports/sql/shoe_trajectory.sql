-- uses: mart_price_trajectory
SELECT row_number() OVER (ORDER BY sold_date, sale_key) AS position,
       sold_date, sold_price, pct_premium, rolling_7d_avg_pct_premium, size
FROM mart_price_trajectory
WHERE search_term = (
    SELECT search_term FROM mart_price_trajectory
    GROUP BY search_term ORDER BY count(*) DESC, search_term LIMIT 1
)
