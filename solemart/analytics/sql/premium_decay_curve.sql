-- uses: sales_enriched
SELECT release_type, floor(days_since_release / 7)::INTEGER AS week_since_release,
       count(*) AS sales_count,
       count(DISTINCT shoe_key) AS shoe_count,
       (round(sum(pct_premium) * 10000 / count(*)) / 10000)::DECIMAL(16, 4) AS avg_pct_premium,
       (round(median((pct_premium * 10000)::BIGINT)) / 10000)::DECIMAL(16, 4) AS median_pct_premium
FROM sales_enriched
WHERE pct_premium IS NOT NULL
GROUP BY ALL
