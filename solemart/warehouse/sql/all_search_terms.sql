-- uses: landing_read
SELECT DISTINCT search_term FROM landing_read WHERE search_term IS NOT NULL
