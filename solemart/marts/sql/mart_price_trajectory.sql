-- uses: sales_enriched, rolling_premium, premium_rank, premium_delta
SELECT sale_key, sale.shoe_key, search_term, brand, silhouette, size, sale.sold_date, sold_price,
       sale.pct_premium, rolling_7d_avg_pct_premium, premium_rank_in_shoe,
       premium_delta_vs_prev_sale
FROM sales_enriched AS sale
JOIN rolling_premium USING (shoe_key, sold_date)
JOIN premium_rank USING (sale_key)
JOIN premium_delta USING (sale_key)
