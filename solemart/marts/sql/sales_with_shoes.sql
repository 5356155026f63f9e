-- uses: stg_sales
SELECT sale_key, shoe_key, sold_date, sold_price, search_term, brand, silhouette, model_name
FROM stg_sales JOIN dim_shoes USING (shoe_key)
