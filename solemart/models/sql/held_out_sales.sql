-- uses: dollar_sales
SELECT sale_key, shoe_key, sold_price,
       (round(coalesce(median(cents) OVER (PARTITION BY shoe_key), median(cents) OVER ())) / 100)
           ::DECIMAL(10, 2) AS baseline_price
FROM (
    SELECT *, CASE WHEN sold_date < DATE '2024-07-01' THEN (sold_price * 100)::BIGINT END AS cents
    FROM dollar_sales SEMI JOIN dim_shoes USING (shoe_key)
)
QUALIFY cents IS NULL AND baseline_price IS NOT NULL
