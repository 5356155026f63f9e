-- uses: stg_sales
SELECT *, date_trunc('month', sold_date)::DATE AS sale_month FROM stg_sales WHERE currency = 'USD'
