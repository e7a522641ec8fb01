SELECT object_type, record_id, sequence AS valid_from, lead(sequence) OVER record AS valid_to,
    valid_to IS NULL AS is_current, lead(archived, 1, false) OVER record AS ended_by_delete,
    delivery_id, nullif(properties['stage'], '') AS stage
FROM (
    SELECT * FROM crm_changes
    QUALIFY row_number() OVER (
        PARTITION BY object_type, record_id, sequence ORDER BY archived DESC, delivery_id DESC
    ) = 1
)
WINDOW record AS (PARTITION BY object_type, record_id ORDER BY sequence)
QUALIFY NOT archived
