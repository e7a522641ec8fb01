SELECT message_id, reply_to_id, team_id, channel_id, sequence AS last_modified_at,
    removed AS deleted,
    CASE WHEN NOT removed THEN sender.id END AS sender_id,
    CASE WHEN NOT removed THEN body.content END AS content
FROM newest_posts
