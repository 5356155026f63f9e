-- uses: stg_social_posts
SELECT shoe_key, date_trunc('month', created_date)::DATE AS post_month,
       coalesce(subreddit, 'unknown') AS subreddit, search_term,
       count(*) AS post_count,
       sum(score)::BIGINT AS total_score,
       sum(num_comments)::BIGINT AS total_comments,
       count(DISTINCT created_date)::INTEGER AS active_days,
       first(source_post_id ORDER BY score DESC, num_comments DESC, post_key) AS top_post_id
FROM stg_social_posts JOIN dim_shoes USING (shoe_key)
GROUP BY ALL
