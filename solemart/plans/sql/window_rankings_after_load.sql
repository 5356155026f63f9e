-- uses: drops_derive, multi_source_sales
WITH retail AS (
    SELECT search_term, first(retail_price ORDER BY release_date, drop_key) AS retail_price
    FROM (FROM dim_drops JOIN dim_shoes USING (shoe_key) UNION ALL BY NAME FROM drops_derive)
    GROUP BY search_term
),
sales AS (
    SELECT search_term, sold_date,
           round(((sold_price - retail_price) * 100)::BIGINT * 10000 / nullif(retail_price * 100, 0))
               ::HUGEINT AS points
    FROM (FROM fact_sales JOIN dim_shoes USING (shoe_key) UNION ALL BY NAME FROM multi_source_sales)
    LEFT JOIN retail USING (search_term)
    WHERE sold_price > 0
),
windows (window_name, first_day, last_day) AS (
    VALUES ('all', DATE '-infinity', DATE 'infinity'),
           ('month', DATE '2024-09-01', DATE '2024-09-30'),
           ('span', DATE '2024-09-15', DATE '2024-11-15')
)
SELECT window_name,
       row_number() OVER (PARTITION BY window_name ORDER BY avg_premium DESC NULLS FIRST, search_term)
           AS position,
       * EXCLUDE (window_name)
FROM (
    SELECT window_name, search_term, count(*) AS sales_count,
           (round(sum(points) / (10 * count(*))) / 10)::DECIMAL(18, 1) AS avg_premium,
           (round(max(points) / 10) / 10)::DECIMAL(18, 1) AS peak_premium,
           (round(sqrt(count(*) * sum(points * points) - sum(points) * sum(points)) / count(*))
               / 10000)::DECIMAL(16, 4) AS volatility
    FROM sales JOIN windows ON sold_date BETWEEN first_day AND last_day
    GROUP BY window_name, search_term
)
