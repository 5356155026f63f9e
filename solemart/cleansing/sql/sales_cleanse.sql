-- uses: sales_rejects, sale_ids, conform_names, clean_prices, clean_dates, clean_sizes
SELECT row_id, source_item_id, search_term,
       coalesce(regexp_replace(brand, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS brand,
       search_term AS title,
       sold_price, clean_prices.retail_price, sold_date, clean_dates.release_date, size,
       nullif(regexp_replace(buyer_region, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS buyer_region
FROM sales_export
JOIN sale_ids USING (row_id)
JOIN conform_names USING (sneaker_name)
JOIN clean_prices USING (row_id)
JOIN clean_dates USING (row_id)
JOIN clean_sizes USING (row_id)
WHERE row_id NOT IN (SELECT row_id FROM sales_rejects)
