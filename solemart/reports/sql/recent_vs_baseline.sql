-- uses: sales_enriched
WITH aged AS (
    SELECT search_term, sold_date, (pct_premium * 10000)::HUGEINT AS points,
           max(sold_date) OVER (PARTITION BY search_term) - sold_date AS days_old
    FROM sales_enriched
), totals AS (
    SELECT search_term, max(sold_date) AS last_sale_date,
           sum(points) FILTER (days_old < 7) AS recent_sum,
           count(*) FILTER (days_old < 7) AS recent_count,
           sum(points) FILTER (days_old BETWEEN 7 AND 89) AS baseline_sum,
           count(*) FILTER (days_old BETWEEN 7 AND 89) AS baseline_count
    FROM aged
    GROUP BY search_term
)
SELECT search_term, last_sale_date,
       (round(recent_sum / recent_count) / 10000)::DECIMAL(16, 4) AS recent_premium,
       (round(baseline_sum / baseline_count) / 10000)::DECIMAL(16, 4) AS baseline_premium,
       (round((recent_sum * baseline_count - baseline_sum * recent_count)
           / (10 * recent_count * baseline_count)) / 10)::DECIMAL(18, 1) AS delta_points
FROM totals
