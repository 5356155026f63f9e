SELECT shoe_key, search_term, slug, count(*) OVER (PARTITION BY slug) AS variant_count, sales_count,
       first_value(shoe_key) OVER (PARTITION BY slug ORDER BY sales_count DESC, shoe_key)
           AS main_shoe_key
FROM (
    SELECT shoe_key, search_term,
           coalesce(
               nullif(trim(regexp_replace(lower(search_term), '[^a-z0-9]+', '-', 'g'), '-'), ''),
               'untitled'
           ) AS slug,
           (SELECT count(*) FROM fact_sales AS sale WHERE sale.shoe_key = shoe.shoe_key)
               AS sales_count
    FROM dim_shoes AS shoe
)
QUALIFY variant_count > 1
