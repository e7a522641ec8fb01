SELECT tag_webid, ts, value, coalesce(good, true) AS good,
    coalesce(questionable, false) AS questionable, coalesce(substituted, false) AS substituted,
    coalesce(annotated, false) AS annotated, coalesce(units, '') AS units
FROM sensor_values
WHERE ts BETWEEN '2025-03-14T00:00:00Z' AND '2025-03-16T00:00:00Z'
