WITH steps AS (
    SELECT shoe_key, geo, point_date AS last_seen_on,
           lead(point_date) OVER (PARTITION BY shoe_key, geo ORDER BY point_date) AS resumed_on
    FROM (SELECT DISTINCT shoe_key, geo, point_date FROM fact_search_interest)
)
SELECT *, (resumed_on - last_seen_on) // step_days - 1 AS missing_points
FROM steps
JOIN (
    SELECT shoe_key, geo, min(resumed_on - last_seen_on)::INTEGER AS step_days
    FROM steps GROUP BY ALL
) USING (shoe_key, geo)
WHERE missing_points > 0
