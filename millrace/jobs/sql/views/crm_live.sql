SELECT * FROM crm_changes
QUALIFY NOT archived AND row_number() OVER (
    PARTITION BY object_type, record_id ORDER BY sequence DESC, archived DESC, delivery_id DESC
) = 1
