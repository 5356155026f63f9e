-- uses: ingest_listings
SELECT source_item_id, response_id, search_term, sold_price, currency, sold_date,
       count(DISTINCT response_id) OVER listing AS responses_seen,
       max(fetched_at) OVER listing AS last_seen_at
FROM ingest_listings
JOIN (SELECT DISTINCT response_id, fetched_at FROM listing_responses) USING (response_id)
WINDOW listing AS (PARTITION BY source_item_id)
QUALIFY row_number() OVER (PARTITION BY source_item_id ORDER BY response_id, position) = 1
