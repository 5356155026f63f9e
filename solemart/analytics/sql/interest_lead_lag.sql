-- uses: stg_sales
WITH shifted AS (
    SELECT *, point_date + lag_days AS sold_date
    FROM (
        SELECT *, unnest([-14, -7, 0, 7, 14, 21, 28]) AS lag_days
        FROM fact_search_interest WHERE geo = 'US'
    )
), pairs AS (
    SELECT shoe_key, lag_days, interest, coalesce(sold, 0) AS volume
    FROM shifted
    LEFT JOIN (SELECT shoe_key, sold_date, count(*) AS sold FROM stg_sales GROUP BY ALL)
        USING (shoe_key, sold_date)
    WHERE sold_date BETWEEN (SELECT min(sold_date) FROM stg_sales)
                        AND (SELECT max(sold_date) FROM stg_sales)
)
SELECT shoe_key, lag_days, count(*) AS pair_count,
       TRY_CAST(corr(interest, volume) AS DECIMAL(5, 4)) AS correlation
FROM pairs
GROUP BY ALL
HAVING count(*) >= 30
