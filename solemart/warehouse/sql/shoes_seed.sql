SELECT *,
       CASE WHEN search_term IN (SELECT search_term FROM dim_shoes)
           THEN 'updated' ELSE 'inserted' END
           AS action
FROM curated_shoes
UNION ALL
SELECT * EXCLUDE (shoe_key, created_at), 'kept'
FROM dim_shoes ANTI JOIN curated_shoes USING (search_term)
