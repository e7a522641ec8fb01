SELECT 'messages' AS table_name, count(*) AS row_count
FROM newest_posts WHERE NOT removed AND reply_to_id IS NULL
UNION ALL SELECT 'message_replies', count(reply_to_id) FROM newest_posts WHERE NOT removed
UNION ALL SELECT 'channels', count(*) FROM chat_channels
UNION ALL SELECT 'teams', count(DISTINCT team_id) FROM chat_channels
UNION ALL SELECT 'members', count(DISTINCT member_id) FROM member_snapshots
WHERE snapshot_at = (SELECT max(snapshot_at) FROM member_snapshots)
