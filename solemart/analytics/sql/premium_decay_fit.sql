-- uses: dollar_sales, primary_drop
SELECT shoe_key, count(*) AS sales_count,
       exp(regr_intercept(y, x)) AS launch_multiple,
       pow(2, regr_slope(y, x)) AS doubling_factor,
       exp(regr_intercept(y, x) + regr_slope(y, x) * ln(366)) AS year_multiple
FROM (
    SELECT shoe_key, ln(1 + (sold_date - release_date)) AS x, ln(sold_price / retail_price) AS y
    FROM dollar_sales JOIN primary_drop USING (shoe_key)
    WHERE source = 'stockx' AND retail_price > 0 AND sold_date >= release_date
)
GROUP BY shoe_key
HAVING count(*) >= 10 AND count(DISTINCT x) >= 3
