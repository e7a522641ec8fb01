SELECT CASE WHEN reply_to_id IS NULL THEN 'message' ELSE 'reply' END AS kind,
    row_number() OVER (PARTITION BY kind ORDER BY last_modified_at DESC, message_id)::INT AS place,
    message_id, channel_id, last_modified_at, left(body.content, 100) AS content_preview
FROM newest_posts
WHERE NOT removed
QUALIFY place <= 10
