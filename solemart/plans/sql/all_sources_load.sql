-- uses: checked_records, sales_cleanse, watchlist, interest_normalize, ingest_listings, ingest_posts
WITH landed AS (
    SELECT source, coalesce(
               CASE source WHEN 'reddit' THEN source_post_id WHEN 'trends' THEN NULL
                           ELSE source_item_id END,
               [search_term, point_date::VARCHAR, geo]::VARCHAR) AS key,
           missing_required OR negative_price OR long_currency OR bad_interest AS broken
    FROM checked_records
    UNION ALL SELECT 'stockx', source_item_id, false FROM sales_cleanse
    UNION ALL SELECT 'ebay', source_item_id, sold_price < 0 OR length(currency) > 3
    FROM ingest_listings
    UNION ALL SELECT 'reddit', source_post_id, false FROM ingest_posts
    UNION ALL SELECT 'trends', [search_term, point_date::VARCHAR, geo]::VARCHAR,
                     interest NOT BETWEEN 0 AND 100
    FROM interest_normalize SEMI JOIN watchlist USING (search_term)
),
sources (source, target) AS (
    VALUES ('stockx', 'sales'), ('ebay', 'sales'), ('reddit', 'posts'), ('trends', 'interest')
),
held (target, key) AS (
    SELECT 'sales', source_item_id FROM fact_sales
    UNION SELECT 'posts', source_post_id FROM fact_social_posts
    UNION SELECT 'interest', [search_term, point_date::VARCHAR, geo]::VARCHAR
    FROM fact_search_interest JOIN dim_shoes USING (shoe_key)
),
fates AS (
    SELECT source,
           CASE WHEN broken THEN 'quarantined'
                WHEN held.key IS NOT NULL THEN 'stored'
                WHEN row_number() OVER (PARTITION BY target, key, broken ORDER BY source) > 1
                THEN 'repeated'
                ELSE 'inserted'
           END AS fate
    FROM landed JOIN sources USING (source) LEFT JOIN held USING (target, key)
)
SELECT source, EXISTS (FROM landed WHERE broken) AS refused, count(fate) AS landed,
       count(*) FILTER (fate = 'quarantined') AS quarantined,
       count(*) FILTER (fate = 'stored') AS already_stored,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'inserted') AS inserted
FROM sources LEFT JOIN fates USING (source)
GROUP BY source
