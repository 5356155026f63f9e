-- uses: stg_sales
WITH assigned AS (
    SELECT drop_key,
           round(((sold_price - retail_price) * 100)::BIGINT * 10000
               / nullif(retail_price * 100, 0))
               AS points
    FROM stg_sales AS sale
    ASOF JOIN dim_drops ON sale.shoe_key = dim_drops.shoe_key AND sold_date >= release_date
), figures AS (
    SELECT drop_key, count(*) AS sales,
           (round(sum(points) / count(*)) / 10000)::DECIMAL(16, 4) AS avg_pct_premium,
           (max(points) / 10000)::DECIMAL(16, 4) AS peak_pct_premium
    FROM assigned
    GROUP BY drop_key
)
SELECT drop_key, shoe_key, release_date,
       lead(release_date) OVER (PARTITION BY shoe_key ORDER BY release_date) AS next_release_date,
       retail_price, coalesce(sales, 0) AS sales_count, avg_pct_premium, peak_pct_premium
FROM dim_drops LEFT JOIN figures USING (drop_key)
