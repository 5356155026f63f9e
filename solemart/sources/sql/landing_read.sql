-- uses: landed_envelopes
SELECT source, file_name, position::INTEGER AS position,
       record ->> 'search_term' AS search_term,
       record ->> 'source_item_id' AS source_item_id,
       record ->> 'brand' AS brand,
       record ->> 'title' AS title,
       TRY_CAST(record ->> 'sold_price' AS DECIMAL(10, 2)) AS sold_price,
       TRY_CAST(record ->> 'retail_price' AS DECIMAL(10, 2)) AS retail_price,
       record ->> 'currency' AS currency,
       TRY_CAST(record ->> 'sold_date' AS DATE) AS sold_date,
       TRY_CAST(record ->> 'release_date' AS DATE) AS release_date,
       record ->> 'condition' AS condition,
       TRY_CAST(record ->> 'size' AS DECIMAL(4, 1)) AS size,
       record ->> 'buyer_region' AS buyer_region,
       record ->> 'source_post_id' AS source_post_id,
       record ->> 'subreddit' AS subreddit,
       TRY_CAST(record ->> 'score' AS INTEGER) AS score,
       TRY_CAST(record ->> 'num_comments' AS INTEGER) AS num_comments,
       TRY_CAST(record ->> 'created_utc' AS TIMESTAMPTZ) AS created_utc,
       TRY_CAST(record ->> 'point_date' AS DATE) AS point_date,
       TRY_CAST(record ->> 'interest' AS INTEGER) AS interest,
       record ->> 'geo' AS geo
FROM (
    SELECT source, file_name, generate_subscripts(records, 1) - 1 AS position,
           unnest(records) AS record
    FROM (SELECT *, json_extract(envelope, '$.records[*]') AS records FROM landed_envelopes)
)
