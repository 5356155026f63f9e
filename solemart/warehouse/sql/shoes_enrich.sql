-- uses: valid_records
WITH firsts AS (
    SELECT * FROM valid_records
    WHERE source = 'stockx'
    QUALIFY row_number() OVER (PARTITION BY search_term ORDER BY file_name, position) = 1
)
SELECT shoe_key, search_term,
       CASE WHEN source IS NULL THEN dim_shoes.brand ELSE nullif(firsts.brand, '') END AS brand,
       silhouette,
       CASE WHEN source IS NULL THEN model_name ELSE coalesce(nullif(title, ''), search_term) END
           AS model_name,
       colorway, gender, source IS NOT NULL AS enriched
FROM dim_shoes LEFT JOIN firsts USING (search_term)
