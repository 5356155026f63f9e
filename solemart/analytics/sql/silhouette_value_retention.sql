-- uses: sales_enriched
WITH phases AS (
    SELECT brand, silhouette, days_since_release >= 365 AS is_mature, count(*) AS sales,
           (round(sum(pct_premium) * 10000 / count(*)) / 10000)::DECIMAL(16, 4) AS premium
    FROM sales_enriched
    WHERE pct_premium IS NOT NULL
      AND (days_since_release BETWEEN 0 AND 89 OR days_since_release >= 365)
    GROUP BY ALL
)
SELECT brand, silhouette, launch.sales AS launch_sales, mature.sales AS mature_sales,
       launch.premium AS launch_premium, mature.premium AS mature_premium,
       (mature.premium - launch.premium)::DECIMAL(16, 4) AS premium_change,
       rank() OVER (ORDER BY mature.premium - launch.premium DESC) AS retention_rank
FROM phases AS launch JOIN phases AS mature USING (brand, silhouette)
WHERE mature.is_mature AND NOT launch.is_mature
