-- uses: sales_enriched
SELECT shoe_key,
       avg((pct_premium < 0)::INTEGER)
           FILTER (sold_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30') > 0.5 AS fell_below
FROM sales_enriched
GROUP BY shoe_key
HAVING min(sold_date) < DATE '2024-07-01' AND fell_below IS NOT NULL
