-- uses: listings_flatten
SELECT * EXCLUDE (skip_reason) FROM listings_flatten WHERE skip_reason IS NULL
