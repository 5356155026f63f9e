-- uses: mart_shoe_performance
SELECT row_number() OVER (ORDER BY release_date DESC, drop_key) AS position,
       drop_key, release_date, brand, model_name, release_type, retail_price, sales_count,
       (round(avg_pct_premium, 3) * 100)::DECIMAL(18, 1) AS avg_pct_premium,
       (round(peak_pct_premium, 3) * 100)::DECIMAL(18, 1) AS peak_pct_premium
FROM dim_drops JOIN mart_shoe_performance USING (shoe_key)
