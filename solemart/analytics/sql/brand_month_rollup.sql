-- uses: sales_enriched
SELECT CASE grouping(brand, sale_month)
           WHEN 0 THEN 'brand_month' WHEN 1 THEN 'brand' WHEN 2 THEN 'month' ELSE 'total'
       END AS level,
       brand, sale_month,
       count(*) AS sales_count,
       count(DISTINCT shoe_key) AS shoe_count,
       count(*) FILTER (pct_premium < 0) AS below_retail_count,
       sum(sold_price)::DECIMAL(24, 2) AS total_price,
       (round(sum(pct_premium) * 10000 / count(pct_premium)) / 10000)::DECIMAL(16, 4)
           AS avg_pct_premium
FROM (
    SELECT shoe_key, sold_price, pct_premium, coalesce(brand, 'Unknown') AS brand,
           date_trunc('month', sold_date)::DATE AS sale_month
    FROM sales_enriched
)
GROUP BY CUBE (brand, sale_month)
HAVING count(*) > 0
