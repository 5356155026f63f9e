-- uses: sales_cleanse
WITH sales AS (
    SELECT coalesce(buyer_region, 'Unknown') AS region, search_term, sold_price,
           round(((sold_price - retail_price) * 100)::BIGINT * 10000
               / nullif(retail_price * 100, 0))
               AS points,
           count(*) OVER (PARTITION BY region, search_term) AS term_sales
    FROM sales_cleanse
    WHERE sold_price > 0
)
SELECT region AS buyer_region, count(*) AS sales_count,
       sum(sold_price)::DECIMAL(24, 2) AS total_price,
       (round(sum(points) / count(points)) / 10000)::DECIMAL(16, 4) AS avg_pct_premium,
       (round(median(points)) / 10000)::DECIMAL(16, 4) AS median_pct_premium,
       first(search_term ORDER BY term_sales DESC, search_term) AS top_term
FROM sales
GROUP BY region
