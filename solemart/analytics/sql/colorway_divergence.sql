-- uses: sales_enriched
WITH monthly AS (
    SELECT shoe_key, date_trunc('month', sold_date)::DATE AS sale_month, brand, silhouette,
           (round(sum(pct_premium) * 10000 / count(*)) / 10000)::DECIMAL(16, 4) AS avg_pct_premium
    FROM sales_enriched
    WHERE pct_premium IS NOT NULL AND brand IS NOT NULL AND silhouette IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER peers AS peer_count,
           (round(sum(avg_pct_premium) OVER peers * 10000 / count(*) OVER peers) / 10000)
               ::DECIMAL(16, 4) AS peer_premium
    FROM monthly
    WINDOW peers AS (
        PARTITION BY sale_month, brand, silhouette ORDER BY shoe_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT *, (avg_pct_premium - peer_premium)::DECIMAL(16, 4) AS divergence
FROM compared
WHERE peer_count > 0
