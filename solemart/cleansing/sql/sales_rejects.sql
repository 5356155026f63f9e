-- uses: conform_names, clean_prices, clean_dates
SELECT row_id,
       CASE WHEN sale_status IN ('malformed', 'overflow') THEN 'bad_sale_price'
            WHEN search_term IS NULL THEN 'no_name'
            WHEN sale_status = 'blank' THEN 'no_sale_price'
            WHEN sold_date IS NULL THEN 'no_sale_date'
            WHEN retail_status IN ('malformed', 'overflow') THEN 'bad_retail_price'
       END AS reject_reason,
       sneaker_name, order_date, sale_price, sales_export.retail_price
FROM sales_export
LEFT JOIN conform_names USING (sneaker_name)
JOIN clean_prices USING (row_id)
JOIN clean_dates USING (row_id)
WHERE reject_reason IS NOT NULL
