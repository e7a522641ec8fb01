SELECT object_type AS table_name, delivery_id, record_id, updated_at, archived FROM crm_records
