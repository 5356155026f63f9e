-- uses: keys_and_defaults
SELECT search_term, created_at, false AS is_new FROM dim_shoes
UNION ALL
SELECT search_term, created_at, true FROM keys_and_defaults
