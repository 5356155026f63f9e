SELECT date_trunc('month', sold_date)::DATE AS sale_month,
       count(*) AS row_count,
       count(DISTINCT shoe_key) AS shoe_count,
       sum(sold_price)::DECIMAL(24, 2) AS total_price,
       min(sold_date) AS first_sold_date,
       max(sold_date) AS last_sold_date
FROM fact_sales
GROUP BY ALL
