SELECT 'orders' AS destination, 'cdc' AS flow, count(DISTINCT order_id) AS row_count,
    count(DISTINCT order_id) AS key_count, max(fetched_at) AS max_sequence
FROM shop_orders
UNION ALL
SELECT 'crm', 'cdc_with_deletes', count(*), count(*), max(sequence) FROM crm_live
UNION ALL
SELECT 'members', 'snapshot', count(DISTINCT member_id), count(DISTINCT member_id), max(snapshot_at)
FROM member_snapshots
WHERE snapshot_at = (SELECT max(snapshot_at) FROM member_snapshots)
UNION ALL
SELECT 'app_log', 'append', count(*), count(DISTINCT uuid), max(server_upload_time) FROM app_events
UNION ALL
SELECT 'chat_log', 'append', count(*), count(DISTINCT message_id), max(last_modified_at)
FROM chat_messages
