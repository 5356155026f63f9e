-- uses: valid_records
SELECT DISTINCT search_term, NULL::VARCHAR AS brand, NULL::VARCHAR AS silhouette,
       NULL::VARCHAR AS model_name, NULL::VARCHAR AS colorway, NULL::VARCHAR AS gender,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
FROM valid_records ANTI JOIN dim_shoes USING (search_term)
