SELECT pull_id, position::INTEGER AS position, search_term, point.point_date, point.interest,
       coalesce(geo, 'US') AS geo
FROM (
    SELECT *, generate_subscripts(points, 1) - 1 AS position, unnest(points) AS point
    FROM (SELECT DISTINCT * FROM interest_pulls)
)
WHERE point.point_date IS NOT NULL AND point.interest IS NOT NULL AND point.is_partial IS NOT TRUE
