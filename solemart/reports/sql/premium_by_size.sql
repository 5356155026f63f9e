-- uses: sales_enriched
SELECT search_term, size, count(*) AS sales_count,
       (round(sum(pct_premium) * 10000 / count(*)) / 10000)::DECIMAL(16, 4) AS avg_pct_premium
FROM sales_enriched
WHERE size IS NOT NULL
GROUP BY ALL
