-- uses: landing_read
SELECT source, file_name, position, shoe_key FROM landing_read JOIN dim_shoes USING (search_term)
