WITH sales AS (
    SELECT * FROM fact_sales WHERE sold_price > 0 AND currency = 'USD'
), quartiles AS (
    SELECT shoe_key,
           (quantile_cont((sold_price * 100)::BIGINT, 0.25) / 100)::DECIMAL(12, 4) AS q1_price,
           (quantile_cont((sold_price * 100)::BIGINT, 0.75) / 100)::DECIMAL(12, 4) AS q3_price
    FROM sales
    GROUP BY shoe_key
    HAVING count(*) >= 20
)
SELECT sale_key, shoe_key, sold_price, q1_price, q3_price,
       CASE WHEN sold_price < q1_price - 3 * (q3_price - q1_price) THEN 'low'
            WHEN sold_price > q3_price + 3 * (q3_price - q1_price) THEN 'high'
       END AS direction
FROM sales JOIN quartiles USING (shoe_key)
WHERE direction IS NOT NULL
