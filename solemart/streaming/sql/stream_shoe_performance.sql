-- uses: mart_shoe_performance, stg_sales
SELECT shoe_key, search_term, sales_count, avg_pct_premium, peak_pct_premium, premium_volatility,
       sold_date AS last_sold_date, sold_price AS last_sold_price
FROM mart_shoe_performance JOIN stg_sales USING (shoe_key)
QUALIFY row_number() OVER (PARTITION BY shoe_key ORDER BY sold_date DESC, sale_key DESC) = 1
