SELECT file_name,
       nullif(regexp_extract(file_name, '^(stockx|ebay|reddit|trends)_.*\.json$', 1), '') AS source,
       CASE WHEN source IS NOT NULL AND json_valid(body) AND regexp_matches(body, '^\s*\{')
            THEN body
       END AS envelope
FROM landing_files
