WITH windows AS (
    SELECT no::INT AS window_no,
        TIMESTAMPTZ '2025-03-01T00:00:00Z' + to_hours(24 * (no - 1)) AS window_start,
        least(window_start + INTERVAL 24 HOURS, TIMESTAMPTZ '2025-03-30T22:00:00Z') AS window_end
    FROM generate_series(1, 30) AS numbers(no)
), placed AS (
    SELECT coalesce(window_no, 0) AS window_no, uuid, server_upload_time
    FROM app_events
    LEFT JOIN windows ON server_upload_time > window_start AND server_upload_time <= window_end
)
SELECT window_no, window_start, window_end, count(uuid) AS row_count,
    count(DISTINCT uuid) AS event_count,
    min(server_upload_time) AS min_cursor, max(server_upload_time) AS max_cursor
FROM (SELECT * FROM windows UNION ALL SELECT 0, NULL, NULL)
LEFT JOIN placed USING (window_no)
GROUP BY ALL
