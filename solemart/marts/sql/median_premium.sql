-- uses: mart_shoe_performance
SELECT shoe_key, sales_count, median_pct_premium FROM mart_shoe_performance
