-- uses: sales_enriched
SELECT min(sold_date) AS first_sale_date, max(sold_date) AS last_sale_date FROM sales_enriched
