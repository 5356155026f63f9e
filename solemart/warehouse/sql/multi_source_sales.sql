-- uses: valid_records, insert_if_absent
SELECT source_item_id, source, search_term, title, sold_price,
       CASE source WHEN 'stockx' THEN 'USD' ELSE currency END AS currency,
       sold_date,
       CASE source WHEN 'stockx' THEN 'New' ELSE condition END AS condition,
       size, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingested_at
FROM valid_records SEMI JOIN insert_if_absent USING (file_name, position)
