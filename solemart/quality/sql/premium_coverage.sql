-- uses: primary_drop
SELECT source,
       CASE WHEN sold_price <= 0 THEN 'price_not_positive'
            WHEN shoe_key NOT IN (SELECT shoe_key FROM dim_shoes) THEN 'unknown_shoe'
            WHEN release_date IS NULL THEN 'no_release'
            WHEN retail_price IS NULL THEN 'no_retail'
            WHEN retail_price = 0 THEN 'zero_retail'
            WHEN currency <> 'USD' THEN 'foreign_currency'
            ELSE 'priced'
       END AS outcome,
       count(*) AS sales_count,
       count(DISTINCT shoe_key) AS shoe_count
FROM fact_sales LEFT JOIN primary_drop USING (shoe_key)
GROUP BY 1, 2
