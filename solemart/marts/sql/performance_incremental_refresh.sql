-- uses: stg_sales, drops_seed
SELECT shoe_key, search_term, brand, model_name, count(*) AS sales_count,
       (round(sum(sold_price) * 100 / count(*)) / 100)::DECIMAL(10, 2) AS avg_sold_price,
       (round(sum(gain) * 100 / count(*)) / 100)::DECIMAL(11, 2) AS avg_absolute_premium,
       (round(sum(points) / count(*)) / 10000)::DECIMAL(16, 4) AS avg_pct_premium,
       (round(median(points)) / 10000)::DECIMAL(16, 4) AS median_pct_premium,
       (max(points) / 10000)::DECIMAL(16, 4) AS peak_pct_premium,
       (round(sqrt(count(*) * sum(points * points) - sum(points) * sum(points)) / count(*)) / 10000)
           ::DECIMAL(16, 4) AS premium_volatility,
       count(*) FILTER (ingested_at >= TIMESTAMPTZ '2024-09-01 00:00:00+00') AS new_sales,
       is_new AS new_release,
       CASE WHEN new_sales = count(*) THEN 'inserted'
            WHEN new_sales > 0 OR is_new THEN 'updated'
            ELSE 'kept'
       END AS change
FROM (
    SELECT *, sold_price - retail_price AS gain,
           round((gain * 100)::BIGINT * 10000 / nullif(retail_price * 100, 0))::HUGEINT AS points
    FROM stg_sales JOIN dim_shoes USING (shoe_key)
    JOIN (
        SELECT shoe_key, retail_price, is_new IS TRUE AS is_new
        FROM dim_shoes LEFT JOIN drops_seed USING (shoe_key)
        QUALIFY row_number() OVER (PARTITION BY shoe_key ORDER BY release_date) = 1
    ) USING (shoe_key)
)
GROUP BY shoe_key, search_term, brand, model_name, is_new
