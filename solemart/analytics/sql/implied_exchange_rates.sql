-- uses: dollar_sales
WITH benchmarks AS (
    SELECT shoe_key, condition, sale_month, round(sum(sold_price) * 100 / count(*)) AS cents
    FROM dollar_sales
    GROUP BY ALL
)
SELECT currency, sale_month, count(*) AS sales_count, count(cents) AS matched_count,
       (round(10000 + median(round(((sold_price * 100)::BIGINT - cents) * 10000 / cents))) / 10000)
           ::DECIMAL(16, 4) AS units_per_dollar
FROM (SELECT *, date_trunc('month', sold_date)::DATE AS sale_month FROM stg_sales)
LEFT JOIN benchmarks USING (shoe_key, condition, sale_month)
WHERE currency <> 'USD'
GROUP BY ALL
