-- uses: interest_normalize
SELECT 'trends' AS source, search_term,
       coalesce(
           nullif(trim(regexp_replace(lower(search_term), '[^a-z0-9]+', '-', 'g'), '-'), ''),
           'untitled'
       ) AS slug,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingested_at,
       count(point_date) AS record_count,
       min(point_date) AS first_date,
       max(point_date) AS last_date
FROM (SELECT DISTINCT search_term FROM interest_pulls)
LEFT JOIN interest_normalize USING (search_term)
GROUP BY search_term
