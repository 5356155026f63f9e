-- uses: dollar_sales
WITH benchmarks AS (
    SELECT shoe_key, sale_month, round(sum(sold_price) * 100 / count(*)) AS cents
    FROM dollar_sales
    WHERE source = 'stockx'
    GROUP BY ALL
), gaps AS (
    SELECT sale_month, condition, round(((sold_price * 100)::BIGINT - cents) * 10000 / cents)
        AS points
    FROM dollar_sales LEFT JOIN benchmarks USING (shoe_key, sale_month)
    WHERE source = 'ebay'
)
SELECT sale_month, condition, count(*) AS listing_count, count(points) AS matched_count,
       (round(sum(points) / count(points)) / 10000)::DECIMAL(16, 4) AS avg_gap,
       (round(median(points)) / 10000)::DECIMAL(16, 4) AS median_gap
FROM gaps
GROUP BY ALL
