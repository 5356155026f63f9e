-- uses: rows_after_load
SELECT target, count(*) FILTER (is_new) AS inserted, count(is_new) AS total_rows
FROM unnest([
    'dim_shoes', 'dim_drops', 'fact_sales_ebay', 'fact_sales_stockx', 'fact_social_posts',
    'fact_search_interest'
]) AS targets (target)
LEFT JOIN rows_after_load USING (target)
GROUP BY target
