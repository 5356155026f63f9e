-- uses: sales_cleanse
SELECT search_term, release_date,
       count(*) AS sales_count,
       count(DISTINCT retail_price) AS price_count,
       first(retail_price ORDER BY row_id) AS first_price,
       first(retail_price ORDER BY votes DESC, row_id) AS usual_price
FROM (
    SELECT *, count(*) OVER (PARTITION BY search_term, release_date, retail_price) AS votes
    FROM sales_cleanse
    WHERE release_date IS NOT NULL AND retail_price IS NOT NULL
)
GROUP BY ALL
HAVING price_count > 1
