SELECT *, NULL::VARCHAR AS search_term
FROM (
    SELECT 'dim_drops' AS table_name, drop_key AS row_key, shoe_key FROM dim_drops
    UNION ALL SELECT 'fact_sales', sale_key, shoe_key FROM fact_sales
    UNION ALL SELECT 'fact_social_posts', post_key, shoe_key FROM fact_social_posts
    UNION ALL SELECT 'fact_search_interest', interest_key, shoe_key FROM fact_search_interest
)
WHERE shoe_key NOT IN (SELECT shoe_key FROM dim_shoes)
UNION ALL
SELECT 'curated_drops', entry_id, NULL, search_term
FROM curated_drops
WHERE search_term IS NOT NULL
  AND search_term NOT IN (SELECT search_term FROM dim_shoes)
  AND search_term NOT IN (SELECT search_term FROM curated_shoes)
