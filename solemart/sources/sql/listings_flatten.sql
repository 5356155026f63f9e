WITH responses AS (
    SELECT response_id, search_term,
           CASE WHEN json_valid(body)
                THEN json_extract(body, '$.findCompletedItemsResponse[0].searchResult[0].item[*]')
           END AS items
    FROM (SELECT DISTINCT * FROM listing_responses)
), items AS (
    SELECT response_id, generate_subscripts(items, 1) - 1 AS position, unnest(items) AS item
    FROM responses
), fields AS (
    SELECT response_id, position::INTEGER AS position, search_term,
           item ->> '$.itemId[0]' AS source_item_id,
           item ->> '$.title[0]' AS title,
           trim(item ->> '$.sellingStatus[0].currentPrice[0].__value__') AS price_text,
           item ->> '$.sellingStatus[0].currentPrice[0]."@currencyId"' AS currency,
           left(item ->> '$.listingInfo[0].endTime[0]', 10) AS date_text,
           item ->> '$.condition[0].conditionDisplayName[0]' AS condition,
           '[]' IN (item ->> '$.condition', item ->> '$.condition[0].conditionDisplayName')
               AS has_empty_list
    FROM responses LEFT JOIN items USING (response_id)
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(price_text AS DECIMAL(10, 2))
           END AS sold_price,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(date_text AS DATE)
           END AS sold_date,
           TRY_CAST(
               regexp_extract(title, '(?:^|[^\pL\pN_])(?i:size)?(\d\d?(?:\.5)?)(?:[^\pL\pN_]|$)', 1)
               AS DECIMAL(4, 1)
           ) AS first_number
    FROM fields
)
SELECT response_id, position, source_item_id, search_term, title, sold_price,
       CASE WHEN position IS NOT NULL THEN coalesce(currency, 'USD') END AS currency,
       sold_date, condition,
       CASE WHEN first_number BETWEEN 3 AND 18 THEN first_number END AS size,
       CASE WHEN position IS NULL THEN 'no_items'
            WHEN source_item_id IS NULL OR title IS NULL OR sold_price IS NULL
                 OR sold_date IS NULL OR has_empty_list THEN 'bad_item'
       END AS skip_reason
FROM typed
