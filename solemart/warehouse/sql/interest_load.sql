-- uses: valid_records, mart_search_interest
SELECT search_term, point_date, geo, interest::SMALLINT AS interest
FROM valid_records ANTI JOIN mart_search_interest USING (search_term, point_date, geo)
WHERE source = 'trends'
QUALIFY row_number() OVER (PARTITION BY search_term, point_date, geo
    ORDER BY file_name, position) = 1
