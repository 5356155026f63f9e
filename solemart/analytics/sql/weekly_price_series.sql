-- uses: dollar_sales
WITH traded AS (
    SELECT shoe_key, date_trunc('week', sold_date)::DATE AS week_start, count(*) AS sales,
           first(sold_price ORDER BY sold_date, sale_key) AS open_price,
           max(sold_price) AS high_price,
           min(sold_price) AS low_price,
           last(sold_price ORDER BY sold_date, sale_key) AS last_price
    FROM dollar_sales
    GROUP BY ALL
), weeks AS (
    SELECT shoe_key,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE
               AS week_start
    FROM traded
    GROUP BY shoe_key
)
SELECT shoe_key, week_start, coalesce(sales, 0) AS sales_count, open_price, high_price, low_price,
       last_value(last_price IGNORE NULLS) OVER (PARTITION BY shoe_key ORDER BY week_start)
           AS close_price
FROM weeks LEFT JOIN traded USING (shoe_key, week_start)
