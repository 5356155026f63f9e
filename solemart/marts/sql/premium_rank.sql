-- uses: sales_enriched
SELECT sale_key, shoe_key, pct_premium,
       rank() OVER (PARTITION BY shoe_key ORDER BY pct_premium DESC) AS premium_rank_in_shoe
FROM sales_enriched
