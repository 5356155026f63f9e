WITH texts AS (
    SELECT row_id, unnest(['order', 'release']) AS kind,
           regexp_replace(unnest([order_date, release_date]), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
               AS text
    FROM sales_export
), shapes AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN 'iso'
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN 'us_long'
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d\d') THEN 'us_short'
           END AS shape,
           CASE WHEN contains(text, '0000') THEN NULL
                WHEN shape = 'iso' THEN try_strptime(text, '%Y-%m-%d')
                WHEN shape = 'us_long' THEN try_strptime(text, '%m/%d/%Y')
                WHEN shape = 'us_short' THEN try_strptime(text, '%m/%d/%y')
           END::DATE AS day
    FROM texts
), dates AS (
    SELECT row_id, kind, day,
           CASE WHEN coalesce(text, '') = '' THEN 'blank' WHEN day IS NULL THEN 'invalid' ELSE shape
           END AS format
    FROM shapes
)
SELECT row_id, sold.day AS sold_date, sold.format AS order_format,
       released.day AS release_date, released.format AS release_format
FROM dates AS sold JOIN dates AS released USING (row_id)
WHERE sold.kind = 'order' AND released.kind = 'release'
