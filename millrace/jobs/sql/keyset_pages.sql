SELECT (place - 1) // 1000 + 1 AS page_no, count(*) AS row_count,
    min(server_upload_time) AS first_cursor, arg_min(uuid, place) AS first_uuid,
    max(server_upload_time) AS last_cursor, arg_max(uuid, place) AS last_uuid,
    count(*) < 1000 AS drained
FROM (
    SELECT *, row_number() OVER (ORDER BY server_upload_time, uuid) AS place
    FROM (SELECT DISTINCT server_upload_time, uuid FROM app_events)
    WHERE server_upload_time > '2025-03-01T00:00:00Z'
        AND server_upload_time <= '2025-03-31T00:00:00Z'
)
GROUP BY page_no
