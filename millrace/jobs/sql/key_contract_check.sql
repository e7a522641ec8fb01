WITH keyed(table_name, key, cursor) AS (
    SELECT 'shop_orders', order_id::VARCHAR, updated_at FROM shop_orders
    UNION ALL SELECT 'crm_records', record_id || ' ' || object_type, updated_at::VARCHAR
        FROM crm_records
    UNION ALL SELECT 'app_events', uuid, server_upload_time::VARCHAR FROM app_events
    UNION ALL SELECT 'sensor_values', ts || ' ' || tag_webid, received_at::VARCHAR
        FROM sensor_values
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, key) AS of_key,
        count(cursor) OVER (PARTITION BY table_name, key, cursor) AS of_cursor
    FROM keyed
)
SELECT table_name, count(of_key) AS row_count, row_count - count(key) AS null_key_rows,
    row_count - count(cursor) AS null_cursor_rows, count(DISTINCT key) AS distinct_keys,
    count(DISTINCT key) FILTER (of_key > 1) AS repeated_keys,
    count(DISTINCT key) FILTER (of_cursor > 1) AS tied_keys
FROM unnest(['shop_orders', 'crm_records', 'app_events', 'sensor_values']) AS checked(table_name)
LEFT JOIN sized USING (table_name)
GROUP BY table_name
