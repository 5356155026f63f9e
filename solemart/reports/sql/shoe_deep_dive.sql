-- uses: sales_enriched
SELECT row_number() OVER (ORDER BY search_term) AS position, search_term,
       count(*) AS trajectory_rows,
       min(sold_date) AS first_sale_date,
       max(sold_date) AS last_sale_date,
       count(DISTINCT size) AS size_rows,
       (SELECT count(*) FROM fact_search_interest AS point WHERE point.shoe_key = sale.shoe_key)
           AS interest_rows
FROM sales_enriched AS sale
GROUP BY shoe_key, search_term
