SELECT row_number() OVER (ORDER BY server_upload_time DESC NULLS FIRST, uuid)::INT AS position,
    uuid, platform, country, event_time, server_upload_time
FROM (SELECT DISTINCT * FROM app_events)
WHERE platform IN ('web', 'phone', 'tablet') AND country IS DISTINCT FROM 'DE'
    AND library = 'collector/2'
    AND event_time >= '2025-03-02T00:00:00Z' AND event_time < '2025-03-30T00:00:00Z'
QUALIFY position BETWEEN 101 AND 200
