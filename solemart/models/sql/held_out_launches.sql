-- uses: sales_enriched
SELECT shoe_key, release_date, (points / 10000)::DECIMAL(16, 4) AS actual_premium,
       (round(median(points) FILTER (release_date <= DATE '2023-12-01') OVER ()) / 10000)
           ::DECIMAL(16, 4) AS baseline_premium
FROM (
    SELECT shoe_key, release_date, round(median((pct_premium * 10000)::BIGINT)) AS points
    FROM sales_enriched
    WHERE pct_premium IS NOT NULL AND days_since_release BETWEEN 0 AND 29
    GROUP BY ALL
)
QUALIFY release_date >= DATE '2024-01-01' AND baseline_premium IS NOT NULL
