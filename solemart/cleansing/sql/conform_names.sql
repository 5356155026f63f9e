SELECT sneaker_name, search_term, row_count,
       nullif(count(search_term) OVER (PARTITION BY search_term), 0) AS spellings
FROM (
    SELECT sneaker_name, count(*) AS row_count,
           nullif(trim(regexp_replace(sneaker_name, '[-\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')), '')
               AS search_term
    FROM sales_export
    WHERE sneaker_name IS NOT NULL
    GROUP BY sneaker_name
)
