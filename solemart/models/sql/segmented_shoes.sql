-- uses: mart_shoe_performance
SELECT shoe_key, sales_count, avg_pct_premium, premium_volatility
FROM mart_shoe_performance
WHERE sales_count >= 10 AND avg_pct_premium IS NOT NULL
