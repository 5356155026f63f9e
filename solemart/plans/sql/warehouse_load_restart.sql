-- uses: rows_after_load
WITH brands AS (
    SELECT search_term, nullif(brand, '') AS brand, file_name, position
    FROM valid_records
    WHERE source = 'stockx'
      AND (SELECT count(*) FROM valid_records) = (SELECT count(*) FROM landing_read)
    UNION ALL
    SELECT search_term, brand, NULL, NULL FROM dim_shoes
), first_brands AS (
    SELECT * FROM brands
    QUALIFY row_number() OVER (PARTITION BY search_term ORDER BY file_name NULLS LAST, position) = 1
)
SELECT search_term, brand,
       count(*) FILTER (target = 'dim_drops') AS release_count,
       count(*) FILTER (starts_with(target, 'fact_sales')) AS sale_count,
       count(*) FILTER (target = 'fact_social_posts') AS post_count,
       count(*) FILTER (target = 'fact_search_interest') AS interest_count,
       0::BIGINT AS added_by_repeat
FROM rows_after_load LEFT JOIN first_brands USING (search_term)
WHERE search_term IS NOT NULL
GROUP BY search_term, brand
