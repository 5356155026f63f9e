-- uses: sales_enriched
SELECT DISTINCT shoe_key, sold_date,
       count(*) OVER today AS sales_count,
       (round(sum(pct_premium) OVER today * 10000 / count(*) OVER today) / 10000)::DECIMAL(16, 4)
           AS avg_pct_premium,
       count(*) OVER seven_days AS sales_7d,
       (round(sum(pct_premium) OVER seven_days * 10000 / count(*) OVER seven_days) / 10000)
           ::DECIMAL(16, 4) AS rolling_7d_avg_pct_premium
FROM sales_enriched
WINDOW today AS (PARTITION BY shoe_key, sold_date),
       seven_days AS (PARTITION BY shoe_key ORDER BY sold_date RANGE INTERVAL 6 DAYS PRECEDING)
