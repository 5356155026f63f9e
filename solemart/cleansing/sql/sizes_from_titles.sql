SELECT sale_key, CASE WHEN first_number BETWEEN 3 AND 18 THEN first_number END AS title_size
FROM (
    SELECT sale_key,
           TRY_CAST(
               regexp_extract(title, '(?:^|[^\pL\pN_])(?i:size)?(\d\d?(?:\.5)?)(?:[^\pL\pN_]|$)', 1)
               AS DECIMAL(4, 1)
           ) AS first_number
    FROM fact_sales
    WHERE source = 'ebay'
)
