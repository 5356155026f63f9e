SELECT *, count(*) AS row_count
FROM (
    SELECT 'dim_drops' AS table_name, 'release_type' AS column_name, release_type AS bad_value
    FROM dim_drops WHERE release_type NOT IN ('general', 'limited', 'collab')
    UNION ALL
    SELECT 'curated_drops', 'release_type', release_type
    FROM curated_drops WHERE release_type NOT IN ('general', 'limited', 'collab')
    UNION ALL
    SELECT 'fact_sales', 'source', source FROM fact_sales WHERE source NOT IN ('ebay', 'stockx')
    UNION ALL
    SELECT 'fact_sales', 'currency', currency FROM fact_sales WHERE currency <> 'USD'
    UNION ALL
    SELECT 'post_results', 'subreddit', subreddit
    FROM post_results WHERE subreddit NOT IN ('sneakers', 'Sneakers', 'SneakerMarket')
)
GROUP BY ALL
