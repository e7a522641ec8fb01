SELECT message_id, fetched_at AS valid_from, lead(fetched_at) OVER polls AS valid_to,
    lead(removed, 1, false) OVER polls AS ended_by_delete, delivery_id, body.content
FROM (
    SELECT * FROM chat_messages
    WHERE fetched_at <= now()
    QUALIFY row_number() OVER (
        PARTITION BY message_id, fetched_at ORDER BY removed DESC, delivery_id DESC
    ) = 1
)
WINDOW polls AS (PARTITION BY message_id ORDER BY fetched_at)
QUALIFY NOT removed
