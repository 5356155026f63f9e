-- uses: valid_records, multi_source_sales
WITH kept AS (
    SELECT source_item_id, 'stored' AS kept_from, source AS kept_source,
           search_term AS kept_search_term, sold_price AS kept_sold_price, sold_date
               AS kept_sold_date
    FROM fact_sales LEFT JOIN dim_shoes USING (shoe_key)
    UNION ALL
    SELECT source_item_id, 'landed', source, search_term, sold_price, sold_date
    FROM multi_source_sales
)
SELECT file_name, position, source_item_id, source, search_term, sold_price, sold_date,
       kept_from, kept_source, kept_search_term, kept_sold_price, kept_sold_date
FROM valid_records JOIN kept USING (source_item_id)
WHERE source IN ('ebay', 'stockx')
  AND (source <> kept_source OR search_term IS DISTINCT FROM kept_search_term
       OR sold_price <> kept_sold_price OR sold_date <> kept_sold_date)
