-- uses: checked_records, ingest_listings
WITH verdicts AS (
    SELECT source AS input_name, missing_required, negative_price, long_currency, bad_interest,
           false AS bad_release_type
    FROM checked_records
    UNION ALL
    SELECT 'listings', false, sold_price < 0, length(currency) > 3, false, false
    FROM ingest_listings
    UNION ALL
    SELECT 'curated_drops', search_term IS NULL OR release_date IS NULL OR release_type IS NULL,
           retail_price < 0, false, false, release_type NOT IN ('general', 'limited', 'collab')
    FROM curated_drops
), counts AS (
    SELECT input_name, count(verdicts.missing_required) AS rows_checked,
           count(*) FILTER (verdicts.missing_required) AS missing_required,
           count(*) FILTER (verdicts.negative_price) AS negative_price,
           count(*) FILTER (verdicts.long_currency) AS long_currency,
           count(*) FILTER (verdicts.bad_interest) AS bad_interest,
           count(*) FILTER (verdicts.bad_release_type) AS bad_release_type
    FROM unnest(['stockx', 'ebay', 'reddit', 'trends', 'listings', 'curated_drops'])
        AS inputs (input_name)
    LEFT JOIN verdicts USING (input_name)
    GROUP BY input_name
)
SELECT *,
       missing_required + negative_price + long_currency + bad_interest + bad_release_type = 0
           AS loadable
FROM counts
