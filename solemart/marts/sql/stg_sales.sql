SELECT * REPLACE (coalesce(condition, 'Unknown') AS condition) FROM fact_sales WHERE sold_price > 0
