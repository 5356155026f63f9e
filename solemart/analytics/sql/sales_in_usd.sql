-- uses: stg_sales, primary_drop
SELECT sale_key, shoe_key, sold_date, currency, sold_price, rate_date, units_per_usd,
       (cents * 0.01)::DECIMAL(18, 2) AS usd_price,
       (sign(cents - retail) * ((abs(cents - retail) * 20000 + retail) // (2 * retail)) * 0.0001)
           ::DECIMAL(22, 4) AS usd_pct_premium
FROM (
    SELECT sale_key, shoe_key, sold_date, sales.currency, sold_price, rate_date,
           if(sales.currency = 'USD', 1, rate)::DECIMAL(12, 6) AS units_per_usd,
           (units_per_usd::DECIMAL(30, 6) * 1000000)::HUGEINT AS millionths,
           ((sold_price * 100)::HUGEINT * 2000000 + millionths) // (2 * millionths) AS cents,
           nullif((retail_price * 100)::HUGEINT, 0) AS retail
    FROM (
        FROM stg_sales SEMI JOIN dim_shoes USING (shoe_key) LEFT JOIN primary_drop USING (shoe_key)
    ) AS sales
    ASOF LEFT JOIN (
        SELECT currency, rate_date, max_by(units_per_usd, rate_id) AS rate
        FROM exchange_rates WHERE units_per_usd > 0 AND currency <> 'USD' GROUP BY ALL
    ) AS rates ON sales.currency = rates.currency AND sold_date >= rate_date
)
