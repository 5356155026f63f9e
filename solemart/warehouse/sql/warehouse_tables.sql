SELECT 'dim_shoes' AS table_name, count(*) AS row_count, min(shoe_key) AS lowest_key,
       max(shoe_key) AS highest_key
FROM dim_shoes
UNION ALL SELECT 'dim_drops', count(*), min(drop_key), max(drop_key) FROM dim_drops
UNION ALL SELECT 'fact_sales', count(*), min(sale_key), max(sale_key) FROM fact_sales
UNION ALL SELECT 'fact_social_posts', count(*), min(post_key), max(post_key) FROM fact_social_posts
UNION ALL SELECT 'fact_search_interest', count(*), min(interest_key), max(interest_key)
FROM fact_search_interest
