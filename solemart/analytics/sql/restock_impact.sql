-- uses: stg_sales, primary_drop
WITH nearby AS (
    SELECT drop_key, shoe_key, release_date,
           CASE WHEN sold_date - release_date BETWEEN -30 AND -1 THEN sold_price END AS earlier,
           CASE WHEN sold_date - release_date BETWEEN 0 AND 29 THEN sold_price END AS later
    FROM dim_drops
    ANTI JOIN primary_drop USING (shoe_key, release_date)
    LEFT JOIN stg_sales USING (shoe_key)
), sides AS (
    SELECT drop_key, shoe_key, release_date,
           count(earlier) AS sales_before,
           count(later) AS sales_after,
           (round(sum(earlier) * 100 / count(earlier)) / 100)::DECIMAL(10, 2) AS price_before,
           (round(sum(later) * 100 / count(later)) / 100)::DECIMAL(10, 2) AS price_after
    FROM nearby
    GROUP BY ALL
)
SELECT *,
       (round(((price_after - price_before) * 100)::BIGINT * 10000 / (price_before * 100)) / 10000)
           ::DECIMAL(16, 4) AS price_change
FROM sides
