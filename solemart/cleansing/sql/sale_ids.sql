SELECT row_id, row_index,
       'stockx-' || md5(concat_ws(
           chr(10), row_index, order_date,
               regexp_replace(sneaker_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
       )) AS source_item_id
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS row_index FROM sales_export)
