SELECT row_id, shoe_size,
       TRY_CAST(
           regexp_extract(shoe_size, '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1)
           AS DECIMAL(4, 1)
       ) AS size
FROM sales_export
