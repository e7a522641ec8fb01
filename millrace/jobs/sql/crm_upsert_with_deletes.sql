SELECT object_type, record_id, delivery_id, updated_at,
    nullif(properties['name'], '') AS name, nullif(properties['stage'], '') AS stage
FROM crm_live
