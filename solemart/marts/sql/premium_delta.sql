-- uses: sales_enriched
SELECT sale_key, shoe_key, sold_date, pct_premium,
       (pct_premium - lag(pct_premium) OVER (PARTITION BY shoe_key ORDER BY sold_date, sale_key))
           ::DECIMAL(16, 4) AS premium_delta_vs_prev_sale
FROM sales_enriched
