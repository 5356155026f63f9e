-- uses: sales_enriched
SELECT *, lag(actual_premium) OVER (PARTITION BY shoe_key ORDER BY week_start) AS naive_premium
FROM (
    SELECT shoe_key, date_trunc('week', sold_date)::DATE AS week_start,
           (round(sum(pct_premium) * 10000 / count(*)) / 10000)::DECIMAL(16, 4) AS actual_premium
    FROM sales_enriched
    WHERE pct_premium IS NOT NULL
    GROUP BY ALL
)
QUALIFY naive_premium IS NOT NULL AND week_start >= DATE '2024-07-01'
