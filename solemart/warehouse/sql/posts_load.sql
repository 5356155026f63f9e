-- uses: valid_records
SELECT source_post_id, search_term, subreddit, title, score, num_comments, created_utc
FROM valid_records ANTI JOIN fact_social_posts USING (source_post_id)
WHERE source = 'reddit'
QUALIFY row_number() OVER (PARTITION BY source_post_id ORDER BY file_name, position) = 1
