-- uses: sales_cleanse, watchlist
SELECT search_term, count(*) AS sales_count, min(row_id) AS first_row_id,
       max(sold_date) AS last_sold_date,
       search_term IN (SELECT search_term FROM watchlist) AS on_watchlist
FROM sales_cleanse
GROUP BY search_term
