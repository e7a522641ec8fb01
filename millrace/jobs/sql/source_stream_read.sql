SELECT uuid, event_type, server_upload_time,
    least(
        greatest(
            date_trunc('day', server_upload_time - INTERVAL 1 MICROSECOND) + INTERVAL 24 HOURS,
            TIMESTAMPTZ '2025-03-02T00:00:00Z'
        ),
        TIMESTAMPTZ '2025-03-30T22:00:00Z'
    ) AS window_end
FROM app_events
WHERE server_upload_time <= '2025-03-30T22:00:00Z'
