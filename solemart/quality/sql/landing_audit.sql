-- uses: landed_envelopes
SELECT file_name, source,
       CASE WHEN source IS NULL THEN 'stray'
            WHEN envelope IS NULL THEN 'unreadable'
            WHEN json_type(envelope, '$.records') IS DISTINCT FROM 'ARRAY' THEN 'no_records'
            WHEN declared_count IS DISTINCT FROM actual_count THEN 'miscounted'
            WHEN actual_count = 0 THEN 'empty'
            ELSE 'ok'
       END AS status,
       declared_count, actual_count
FROM (
    SELECT *,
           CASE WHEN json_type(envelope, '$.record_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(envelope ->> '$.record_count' AS BIGINT)
           END AS declared_count,
           len(json_extract(envelope, '$.records[*]')) AS actual_count
    FROM landed_envelopes
)
