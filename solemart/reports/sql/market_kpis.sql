-- uses: mart_shoe_performance
SELECT count(*) AS shoes_tracked,
       (round(sum(avg_pct_premium) * 10000 / count(avg_pct_premium)) / 10000)::DECIMAL(16, 4)
           AS mean_premium,
       max(peak_pct_premium) AS highest_peak_premium,
       sum(sales_count)::BIGINT AS total_sales
FROM mart_shoe_performance
