-- uses: sales_cleanse
SELECT row_number() OVER (ORDER BY count(*) DESC, min(row_id))::INTEGER AS position,
       search_term, count(*) AS sales_count
FROM sales_cleanse
GROUP BY search_term
QUALIFY position <= 15
