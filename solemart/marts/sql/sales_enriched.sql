-- uses: stg_sales, primary_drop
-- DuckDB divides as doubles. Here and elsewhere both sides are first made whole numbers, so that
-- an exact half stays one and rounds away from zero.
SELECT sale_key, shoe_key, source, search_term, brand, silhouette, model_name, size, condition,
       sold_price, sold_date, release_date, retail_price, release_type,
       date_diff('day', release_date, sold_date)::INTEGER AS days_since_release,
       (sold_price - retail_price)::DECIMAL(11, 2) AS absolute_premium,
       (round((absolute_premium * 100)::BIGINT * 10000 / nullif(retail_price * 100, 0)) / 10000)
           ::DECIMAL(16, 4) AS pct_premium
FROM stg_sales JOIN dim_shoes USING (shoe_key) LEFT JOIN primary_drop USING (shoe_key)
