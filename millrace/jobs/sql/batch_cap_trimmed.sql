WITH candidates AS (
    SELECT *, row_number() OVER (PARTITION BY object_type ORDER BY updated_at) AS place
    FROM (SELECT DISTINCT delivery_id, object_type, record_id, updated_at FROM crm_records)
    WHERE updated_at > '2025-03-12T00:00:00Z'
), bounds AS (
    SELECT object_type, max(updated_at) FILTER (place <= 200) AS boundary,
        count(*) <= 200 AND min(updated_at) = max(updated_at) AS is_lone_group
    FROM candidates
    GROUP BY object_type
)
SELECT delivery_id, object_type, record_id, updated_at,
    max(updated_at) OVER (PARTITION BY object_type) AS next_watermark
FROM candidates JOIN bounds USING (object_type)
WHERE updated_at < boundary OR is_lone_group
