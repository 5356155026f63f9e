WITH paused AS (
    SELECT *,
           epoch_us(created_utc) - lag(epoch_us(created_utc)) OVER timeline > 6 * 3600 * 1e6
               AS after_pause
    FROM fact_social_posts
    WINDOW timeline AS (PARTITION BY shoe_key ORDER BY created_utc)
), runs AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY shoe_key ORDER BY created_utc) AS run
    FROM paused
)
SELECT shoe_key, min(created_utc) AS burst_start, max(created_utc) AS burst_end,
       count(*) AS post_count, sum(score)::BIGINT AS total_score,
       sum(num_comments)::BIGINT AS total_comments
FROM runs
GROUP BY shoe_key, run
HAVING count(*) >= 3
