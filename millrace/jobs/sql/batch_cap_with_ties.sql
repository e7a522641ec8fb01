SELECT *, max(updated_at) OVER (PARTITION BY object_type) AS next_watermark
FROM (
    SELECT * FROM (SELECT DISTINCT delivery_id, object_type, record_id, updated_at FROM crm_records)
    WHERE updated_at > '2025-03-11T08:59:59Z'
    QUALIFY rank() OVER (PARTITION BY object_type ORDER BY updated_at) <= 200
)
