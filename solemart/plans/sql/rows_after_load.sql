-- uses: keys_and_defaults, drops_derive, multi_source_sales, posts_load, interest_load
-- One row for each row that the warehouse holds once the landed files are loaded, or refused.
SELECT target, search_term, false AS is_new
FROM (
    SELECT 'dim_shoes' AS target, shoe_key FROM dim_shoes
    UNION ALL SELECT 'dim_drops', shoe_key FROM dim_drops
    UNION ALL SELECT 'fact_sales_' || source, shoe_key FROM fact_sales
    UNION ALL SELECT 'fact_social_posts', shoe_key FROM fact_social_posts
    UNION ALL SELECT 'fact_search_interest', shoe_key FROM fact_search_interest
) LEFT JOIN dim_shoes USING (shoe_key)
UNION ALL
SELECT *, true
FROM (
    SELECT 'dim_shoes', search_term FROM keys_and_defaults
    UNION ALL SELECT 'dim_drops', search_term FROM drops_derive
    UNION ALL SELECT 'fact_sales_' || source, search_term FROM multi_source_sales
    UNION ALL SELECT 'fact_social_posts', search_term FROM posts_load
    UNION ALL SELECT 'fact_search_interest', search_term FROM interest_load
)
WHERE (SELECT count(*) FROM valid_records) = (SELECT count(*) FROM landing_read)
