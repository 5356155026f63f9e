-- uses: sales_enriched, mart_price_trajectory
WITH earlier AS (
    SELECT sale_key,
           (round(sum(pct_premium) OVER seven_days * 10000 / count(*) OVER seven_days) / 10000)
               ::DECIMAL(16, 4) AS old_rolling,
           rank() OVER (PARTITION BY shoe_key ORDER BY pct_premium DESC) AS old_rank,
           pct_premium - lag(pct_premium) OVER (PARTITION BY shoe_key ORDER BY sold_date, sale_key)
               AS old_delta
    FROM sales_enriched
    WHERE sale_key IN (
        SELECT sale_key FROM fact_sales WHERE ingested_at < TIMESTAMPTZ '2024-09-01 00:00:00+00'
    )
    WINDOW seven_days AS (PARTITION BY shoe_key ORDER BY sold_date RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT sale_key, shoe_key, CASE WHEN old_rank IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       sold_date, pct_premium, rolling_7d_avg_pct_premium, premium_rank_in_shoe,
       premium_delta_vs_prev_sale
FROM mart_price_trajectory LEFT JOIN earlier USING (sale_key)
WHERE old_rolling IS DISTINCT FROM rolling_7d_avg_pct_premium
   OR old_rank IS DISTINCT FROM premium_rank_in_shoe
   OR old_delta IS DISTINCT FROM premium_delta_vs_prev_sale
