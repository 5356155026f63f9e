SELECT sale_key, shoe_key, sold_date, sold_price, interest
FROM fact_sales JOIN fact_search_interest USING (shoe_key)
WHERE sold_price > 0 AND point_date = sold_date AND geo = 'US'
