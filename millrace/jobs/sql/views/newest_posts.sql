SELECT * FROM (
    SELECT *, CASE WHEN removed THEN fetched_at ELSE last_modified_at END AS sequence
    FROM chat_messages
)
WHERE sequence IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY sequence DESC, removed DESC, delivery_id DESC
) = 1
