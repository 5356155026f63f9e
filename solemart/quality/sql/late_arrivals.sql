WITH facts AS (
    SELECT 'fact_sales' AS table_name, sold_date AS happened_on, ingested_at FROM fact_sales
    UNION ALL
    SELECT 'fact_social_posts', make_timestamp(epoch_us(created_utc))::DATE, ingested_at
    FROM fact_social_posts
    UNION ALL
    SELECT 'fact_search_interest', point_date, ingested_at FROM fact_search_interest
), delays AS (
    SELECT table_name, make_timestamp(epoch_us(ingested_at))::DATE AS loaded_on,
           (loaded_on - happened_on)::INTEGER AS delay
    FROM facts
)
SELECT table_name, date_trunc('month', loaded_on)::DATE AS load_month,
       count(*) AS row_count,
       count(*) FILTER (delay > 7) AS late_count,
       quantile_disc(delay, 0.5) AS median_delay_days,
       quantile_disc(delay, 0.99) AS p99_delay_days,
       max(delay) AS max_delay_days
FROM delays
GROUP BY ALL
