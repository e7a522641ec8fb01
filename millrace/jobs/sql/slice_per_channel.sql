SELECT DISTINCT delivery_id, channel_id, message_id, last_modified_at, old_watermark,
    max(last_modified_at) OVER (PARTITION BY channel_id) AS new_watermark
FROM chat_messages
LEFT JOIN (
    SELECT channel_id, max(last_modified_at) AS old_watermark FROM chat_messages
    WHERE last_modified_at <= '2025-03-16T00:00:00Z' AND fetched_at <= '2025-03-16T00:00:00Z'
    GROUP BY channel_id
) USING (channel_id)
WHERE last_modified_at <= '2025-03-31T00:00:00Z'
    AND (old_watermark IS NULL OR last_modified_at > old_watermark - INTERVAL 300 SECONDS)
