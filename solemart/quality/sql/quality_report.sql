-- uses: stg_shoes, mart_shoe_performance, mart_price_trajectory, mart_search_interest
WITH cells AS (
    SELECT 'stg_shoes' AS model, to_json(t) AS fields FROM stg_shoes AS t
    UNION ALL SELECT 'stg_drops', to_json(t) FROM dim_drops AS t
    UNION ALL SELECT 'stg_sales', to_json(t) FROM stg_sales AS t
    UNION ALL SELECT 'stg_social_posts', to_json(t) FROM fact_social_posts AS t
    UNION ALL SELECT 'stg_search_interest', to_json(t) FROM fact_search_interest AS t
    UNION ALL SELECT 'mart_shoe_performance', to_json(t) FROM mart_shoe_performance AS t
    UNION ALL SELECT 'mart_price_trajectory', to_json(t) FROM mart_price_trajectory AS t
    UNION ALL SELECT 'mart_search_interest', to_json(t) FROM mart_search_interest AS t
), declared (model, key_columns, shoe_columns, required_columns, listed_columns) AS (
    VALUES ('stg_shoes', ['shoe_key', 'search_term'], [], [], []),
           ('stg_drops', ['drop_key'], ['shoe_key'], [], ['release_type']),
           ('stg_sales', ['sale_key', 'source_item_id'], ['shoe_key'], ['sold_price'], []),
           ('stg_social_posts', ['post_key', 'source_post_id'], ['shoe_key'], [], []),
           ('stg_search_interest', ['interest_key'], ['shoe_key'], ['interest'], []),
           ('mart_shoe_performance', ['shoe_key'], [], ['search_term', 'sales_count'], []),
           ('mart_price_trajectory', ['sale_key'], ['shoe_key'], ['premium_rank_in_shoe'], []),
           ('mart_search_interest', [], ['shoe_key'], ['point_date', 'interest'], [])
), checks AS (
    SELECT model, unnest(key_columns || shoe_columns || required_columns) AS column_name,
           'not_null' AS check_name
    FROM declared
    UNION ALL SELECT model, unnest(key_columns), 'unique' FROM declared
    UNION ALL SELECT model, unnest(shoe_columns), 'relationships' FROM declared
    UNION ALL SELECT model, unnest(listed_columns), 'accepted_values' FROM declared
), counted AS (
    SELECT model, column_name, check_name, fields ->> column_name AS value, count(fields) AS n
    FROM checks LEFT JOIN cells USING (model)
    GROUP BY ALL
)
SELECT model, column_name, check_name, sum(n)::BIGINT AS rows_checked,
       sum(CASE
           WHEN value IS NULL THEN n * (check_name = 'not_null')::INTEGER
           WHEN check_name = 'unique' AND n > 1 THEN 1
           WHEN check_name = 'relationships'
                AND value NOT IN (SELECT shoe_key::VARCHAR FROM stg_shoes) THEN n
           WHEN check_name = 'accepted_values' AND value NOT IN ('general', 'limited', 'collab')
               THEN 1
           ELSE 0
       END)::BIGINT AS failures,
       failures = 0 AS passed
FROM counted
GROUP BY model, column_name, check_name
