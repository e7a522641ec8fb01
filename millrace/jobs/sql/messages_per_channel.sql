SELECT row_number() OVER (
    ORDER BY message_count DESC, team_name NULLS LAST, channel_name NULLS LAST
)::INT AS place, *
FROM (
    SELECT teams.team_name, display_name AS channel_name, count(*) AS message_count,
        max(last_modified_at) AS latest_message, min(post.created_at) AS oldest_message
    FROM newest_posts AS post
    LEFT JOIN chat_channels USING (channel_id)
    LEFT JOIN (SELECT team_id, max(team_name) AS team_name FROM chat_channels GROUP BY ALL) AS teams
        ON teams.team_id = post.team_id
    WHERE NOT removed AND reply_to_id IS NULL
    GROUP BY ALL
)
QUALIFY place <= 20
