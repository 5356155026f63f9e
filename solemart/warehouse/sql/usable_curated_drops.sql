SELECT search_term, release_date, retail_price, release_type, 'US' AS region
FROM curated_drops
WHERE release_date IS NOT NULL AND coalesce(retail_price, 0) >= 0
  AND release_type IN ('general', 'limited', 'collab')
QUALIFY row_number() OVER (PARTITION BY search_term, release_date ORDER BY entry_id) = 1
