-- uses: dollar_sales
WITH days AS (
    SELECT shoe_key, sold_date, count(*) AS sales_count, sum(sold_price) AS turnover
    FROM dollar_sales
    GROUP BY ALL
)
SELECT shoe_key, today.sold_date, today.sales_count,
       sum(past.turnover * pow(0.5, (today.sold_date - past.sold_date) / 14))
           / sum(past.sales_count * pow(0.5, (today.sold_date - past.sold_date) / 14))
               AS smoothed_price,
       sum(past.sales_count * pow(0.5, (today.sold_date - past.sold_date) / 14)) AS effective_sales
FROM days AS today JOIN days AS past USING (shoe_key)
WHERE past.sold_date <= today.sold_date
GROUP BY ALL
