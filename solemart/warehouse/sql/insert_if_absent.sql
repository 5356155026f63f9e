-- uses: valid_records
SELECT source_item_id, source, file_name, position
FROM valid_records ANTI JOIN fact_sales USING (source_item_id)
WHERE source IN ('ebay', 'stockx')
QUALIFY row_number() OVER (PARTITION BY source_item_id ORDER BY source, file_name, position) = 1
