-- uses: sales_enriched
SELECT shoe_key, search_term, brand, model_name, count(*) AS sales_count,
       (round(sum(sold_price) * 100 / count(*)) / 100)::DECIMAL(10, 2) AS avg_sold_price,
       (round(sum(absolute_premium) * 100 / count(*)) / 100)::DECIMAL(11, 2)
           AS avg_absolute_premium,
       (round(sum(points) / count(*)) / 10000)::DECIMAL(16, 4) AS avg_pct_premium,
       (round(median(points)) / 10000)::DECIMAL(16, 4) AS median_pct_premium,
       max(pct_premium) AS peak_pct_premium,
       (round(sqrt(count(*) * sum(points * points) - sum(points) * sum(points)) / count(*)) / 10000)
           ::DECIMAL(16, 4) AS premium_volatility
FROM (SELECT *, (pct_premium * 10000)::HUGEINT AS points FROM sales_enriched)
GROUP BY ALL
