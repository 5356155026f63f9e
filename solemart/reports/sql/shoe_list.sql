-- uses: sales_enriched
SELECT row_number() OVER (ORDER BY search_term) AS position, search_term
FROM sales_enriched
GROUP BY search_term
