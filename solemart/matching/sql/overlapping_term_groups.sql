-- uses: ingest_listings
WITH RECURSIVE found AS (
    SELECT search_term, source_item_id, count(*) OVER (PARTITION BY source_item_id) AS finders
    FROM ingest_listings
    GROUP BY search_term, source_item_id
), reached (search_term, other) AS (
    SELECT search_term, search_term FROM found
    UNION
    SELECT reached.search_term, far.search_term
    FROM reached
    JOIN found AS near ON near.search_term = reached.other
    JOIN found AS far ON far.source_item_id = near.source_item_id
)
SELECT *
FROM (SELECT search_term, min(other) AS group_term, count(*) AS group_size
    FROM reached GROUP BY ALL)
JOIN (
    SELECT search_term, count(*) AS listing_count, count(*) FILTER (finders > 1) AS shared_count
    FROM found GROUP BY ALL
) USING (search_term)
