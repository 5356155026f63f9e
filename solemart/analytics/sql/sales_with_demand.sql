-- uses: stg_sales, stg_social_posts
SELECT sale_key, sale.shoe_key, sold_date, sold_price, interest_date, interest, posts_7d, score_7d
FROM stg_sales AS sale
LEFT JOIN LATERAL (
    SELECT max(point_date) AS interest_date, arg_max(interest, point_date) AS interest
    FROM fact_search_interest AS point
    WHERE point.shoe_key = sale.shoe_key AND geo = 'US' AND sold_date - point_date BETWEEN 1 AND 14
) ON true
LEFT JOIN LATERAL (
    SELECT count(*) AS posts_7d, coalesce(sum(score), 0)::BIGINT AS score_7d
    FROM stg_social_posts AS post
    WHERE post.shoe_key = sale.shoe_key AND sold_date - created_date BETWEEN 1 AND 7
) ON true
