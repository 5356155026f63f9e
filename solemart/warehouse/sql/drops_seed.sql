-- uses: usable_curated_drops
SELECT * EXCLUDE (drop_key), false AS is_new FROM dim_drops
UNION ALL
SELECT shoe_key, release_date, retail_price, release_type, region, true
FROM usable_curated_drops
JOIN dim_shoes USING (search_term)
ANTI JOIN dim_drops USING (shoe_key, release_date)
