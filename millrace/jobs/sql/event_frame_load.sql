SELECT DISTINCT ON (webid) webid, coalesce(name, '') AS name,
    coalesce(template_name, '') AS template_name, start_time, end_time, primary_element_webid,
    coalesce(
        map(map_keys(attributes), [coalesce(value, '') FOR value IN map_values(attributes)]), map()
    ) AS attributes
FROM event_frames
WHERE start_time < '2025-03-16T00:00:00Z'
    AND (end_time IS NULL OR end_time > '2025-02-14T00:00:00Z')
