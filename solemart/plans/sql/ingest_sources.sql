-- uses: sales_cleanse, watchlist, interest_normalize
SELECT source, search_term,
       coalesce(
           nullif(trim(regexp_replace(lower(search_term), '[^a-z0-9]+', '-', 'g'), '-'), ''),
           'untitled'
       ) AS slug,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingested_at,
       record_count, first_date, last_date
FROM (
    SELECT 'stockx' AS source, 'dataset' AS search_term, count(*) AS record_count,
           min(sold_date) AS first_date, max(sold_date) AS last_date
    FROM sales_cleanse
    UNION ALL
    SELECT 'trends', search_term, count(point_date), min(point_date), max(point_date)
    FROM watchlist LEFT JOIN interest_normalize USING (search_term)
    GROUP BY search_term
)
