-- uses: usable_curated_drops
SELECT * FROM curated_shoes LEFT JOIN usable_curated_drops USING (search_term)
