-- uses: stg_sales, stg_social_posts
WITH sales AS (
    SELECT shoe_key, date_trunc('week', sold_date)::DATE AS week_start, count(*) AS sold,
           (round(sum(sold_price) * 100 / count(*)) / 100)::DECIMAL(10, 2) AS avg_sold_price
    FROM stg_sales GROUP BY ALL
), posts AS (
    SELECT shoe_key, date_trunc('week', created_date)::DATE AS week_start, count(*) AS posted,
           sum(score) AS scored
    FROM stg_social_posts GROUP BY ALL
), points AS (
    SELECT shoe_key, date_trunc('week', point_date)::DATE AS week_start,
           (round(sum(interest) * 100 / count(*)) / 100)::DECIMAL(7, 2) AS avg_interest
    FROM fact_search_interest WHERE geo = 'US' GROUP BY ALL
)
SELECT shoe_key, week_start, search_term, coalesce(sold, 0) AS sales_count, avg_sold_price,
       coalesce(posted, 0) AS post_count, coalesce(scored, 0)::BIGINT AS total_score, avg_interest
FROM sales
FULL JOIN posts USING (shoe_key, week_start)
FULL JOIN points USING (shoe_key, week_start)
JOIN dim_shoes USING (shoe_key)
