-- uses: sales_enriched
SELECT sale_key, shoe_key, sold_date, sold_price, release_date, retail_price, release_type
FROM sales_enriched
