SELECT coalesce(nullif(split_part(descriptor, ' ', 1), ''), 'Unknown') AS point_type,
    coalesce(engineering_units, '') AS engineering_units, count(*) AS count_points
FROM (
    SELECT regexp_replace(
        COLUMNS(['descriptor', 'engineering_units']), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'
    )
    FROM plant_elements
    WHERE kind = 'point'
)
GROUP BY ALL
