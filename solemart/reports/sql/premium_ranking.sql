-- uses: sales_enriched
SELECT row_number() OVER (ORDER BY avg_premium DESC NULLS FIRST, search_term) AS position, *
FROM (
    SELECT search_term, count(*) AS sales_count,
           (round(sum(points) / (10 * count(*))) / 10)::DECIMAL(18, 1) AS avg_premium,
           (round(max(points) / 10) / 10)::DECIMAL(18, 1) AS peak_premium,
           (round(sqrt(count(*) * sum(points * points) - sum(points) * sum(points)) / count(*))
               / 10000)::DECIMAL(16, 4) AS volatility
    FROM (SELECT *, (pct_premium * 10000)::HUGEINT AS points FROM sales_enriched)
    WHERE sold_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
    GROUP BY search_term
)
