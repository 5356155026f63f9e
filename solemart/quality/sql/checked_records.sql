-- uses: landing_read
SELECT *,
       search_term IS NULL OR CASE source
           WHEN 'reddit' THEN source_post_id IS NULL OR score IS NULL OR num_comments IS NULL
                              OR created_utc IS NULL
           WHEN 'trends' THEN point_date IS NULL OR interest IS NULL OR geo IS NULL
           ELSE source_item_id IS NULL OR sold_price IS NULL OR sold_date IS NULL
                OR (source = 'ebay' AND currency IS NULL)
       END AS missing_required,
       ((source IN ('stockx', 'ebay') AND sold_price < 0)
           OR (source = 'stockx' AND retail_price < 0))
           IS TRUE AS negative_price,
       (source = 'ebay' AND length(currency) > 3) IS TRUE AS long_currency,
       (source = 'trends' AND interest NOT BETWEEN 0 AND 100) IS TRUE AS bad_interest
FROM landing_read
