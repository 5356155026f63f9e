-- uses: mart_shoe_performance
SELECT shoe_key, sales_count, premium_volatility FROM mart_shoe_performance
