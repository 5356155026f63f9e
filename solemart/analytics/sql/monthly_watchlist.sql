-- uses: sales_enriched
WITH lists AS (
    SELECT sale_month,
           row_number() OVER (PARTITION BY sale_month
               ORDER BY count(*) DESC, min(sale_key))::INTEGER
               AS position,
           search_term, count(*) AS sales_count
    FROM (SELECT *, date_trunc('month', sold_date)::DATE AS sale_month FROM sales_enriched)
    GROUP BY sale_month, search_term
    QUALIFY position <= 15
)
SELECT *,
       (SELECT past.position FROM lists AS past
        WHERE past.search_term = lists.search_term
          AND past.sale_month = lists.sale_month - INTERVAL 1 MONTH) AS previous_position,
       (SELECT count(*)::INTEGER FROM lists AS past
        WHERE past.search_term = lists.search_term
          AND past.sale_month <= lists.sale_month) AS months_listed
FROM lists
