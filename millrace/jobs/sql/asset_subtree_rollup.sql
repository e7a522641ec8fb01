SELECT element.webid, count(*) FILTER (below.kind = 'element') AS element_count,
    count(*) FILTER (below.kind = 'point') AS point_count,
    coalesce(sum(readings), 0)::BIGINT AS reading_count, max(newest) AS last_ts
FROM rooted_elements AS element
LEFT JOIN (SELECT webid, kind, unnest(ancestors) AS ancestor FROM rooted_elements) AS below
    ON below.ancestor = element.webid
LEFT JOIN (
    SELECT tag_webid, count(DISTINCT reading_id) AS readings, max(ts) AS newest
    FROM sensor_values
    GROUP BY tag_webid
) ON tag_webid = below.webid
WHERE element.kind = 'element'
GROUP BY element.webid
