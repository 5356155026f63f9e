-- uses: ingest_listings
SELECT source_item_id, 'ebay' AS source, search_term, title, sold_price, currency, sold_date,
       condition, size
FROM ingest_listings ANTI JOIN fact_sales USING (source_item_id)
WHERE sold_price >= 0 AND length(currency) <= 3
QUALIFY row_number() OVER (PARTITION BY source_item_id ORDER BY response_id, position) = 1
