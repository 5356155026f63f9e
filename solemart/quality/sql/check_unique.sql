-- uses: landing_read
SELECT target, key_value, point_date, geo, count(*) AS occurrences,
       count(DISTINCT file_name) AS file_count
FROM (
    SELECT 'fact_search_interest' AS target, search_term AS key_value, point_date, geo, file_name
    FROM landing_read WHERE source = 'trends' AND point_date IS NOT NULL AND geo IS NOT NULL
    UNION ALL
    SELECT 'fact_social_posts', source_post_id, NULL, NULL, file_name
    FROM landing_read WHERE source = 'reddit'
    UNION ALL
    SELECT 'fact_sales', source_item_id, NULL, NULL, file_name
    FROM landing_read WHERE source IN ('ebay', 'stockx')
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
