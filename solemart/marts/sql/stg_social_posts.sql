SELECT post_key, shoe_key, source_post_id, lower(subreddit) AS subreddit, title, score,
       num_comments, created_utc, make_timestamp(epoch_us(created_utc))::DATE AS created_date
FROM fact_social_posts
