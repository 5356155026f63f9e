-- uses: sales_enriched
WITH shoes AS (
    SELECT search_term,
           (round(sum(pct_premium) * 10000 / (10 * count(*))) / 10)::DECIMAL(18, 1) AS avg_premium,
           count(*) AS sales_count
    FROM sales_enriched
    GROUP BY search_term
)
SELECT false AS nulls_last,
       row_number() OVER (ORDER BY avg_premium DESC NULLS FIRST, search_term)::INTEGER
           AS position, *
FROM shoes QUALIFY position <= 10
UNION ALL
SELECT true AS nulls_last,
       row_number() OVER (ORDER BY avg_premium DESC NULLS LAST, search_term)::INTEGER AS position, *
FROM shoes QUALIFY position <= 10
