-- uses: posts_normalize
SELECT * EXCLUDE (skip_reason) FROM posts_normalize WHERE skip_reason IS NULL
