-- uses: valid_records
SELECT search_term, release_date, retail_price, 'general' AS release_type, 'US' AS region
FROM valid_records
ANTI JOIN (SELECT * FROM dim_drops JOIN dim_shoes USING (shoe_key))
    USING (search_term, release_date)
WHERE source = 'stockx' AND release_date IS NOT NULL AND retail_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_term, release_date ORDER BY file_name, position) = 1
