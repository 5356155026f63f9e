WITH cells AS (
    UNPIVOT (
        SELECT 'sales_export' AS table_name, row_id AS row_key,
               COLUMNS(['order_date', 'sneaker_name', 'sale_price']) IS NULL
        FROM sales_export
        UNION ALL BY NAME
        SELECT 'post_results' AS table_name, result_id AS row_key,
               COLUMNS(['post_id', 'score', 'num_comments', 'created_utc']) IS NULL
        FROM post_results
        UNION ALL BY NAME
        SELECT 'listing_responses' AS table_name, response_id AS row_key, body IS NULL AS body
        FROM listing_responses
        UNION ALL BY NAME
        SELECT 'interest_pulls' AS table_name, pull_id AS row_key, points IS NULL AS points
        FROM interest_pulls
        UNION ALL BY NAME
        SELECT 'curated_drops' AS table_name, entry_id AS row_key,
               COLUMNS(['search_term', 'release_date', 'release_type']) IS NULL
        FROM curated_drops
    ) ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE is_missing
)
SELECT table_name, column_name, row_key, count(*) AS occurrences
FROM cells
WHERE is_missing
GROUP BY ALL
