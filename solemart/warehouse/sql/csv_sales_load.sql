-- uses: valid_records
SELECT source_item_id, source, search_term, title, sold_price, 'USD' AS currency, sold_date,
       'New' AS condition, size
FROM valid_records ANTI JOIN fact_sales USING (source_item_id)
WHERE source = 'stockx'
QUALIFY row_number() OVER (PARTITION BY source_item_id ORDER BY file_name, position) = 1
