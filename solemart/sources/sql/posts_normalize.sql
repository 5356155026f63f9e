SELECT result_id, post_id AS source_post_id, search_term, subreddit, title,
       coalesce(score, 0) AS score,
       coalesce(num_comments, 0) AS num_comments,
       CASE WHEN has_time THEN to_timestamp(created_utc) END AS created_utc,
       CASE WHEN post_id IS NULL THEN 'no_post_id'
            WHEN has_time IS NOT TRUE THEN 'bad_time'
       END AS skip_reason
FROM (
    SELECT DISTINCT *, created_utc >= 0 AND created_utc < 253402300800 AS has_time
    FROM post_results
    WHERE subreddit IN ('sneakers', 'Sneakers', 'SneakerMarket')
)
QUALIFY row_number() OVER (PARTITION BY search_term, subreddit, fetched_at
    ORDER BY result_id) <= 100
