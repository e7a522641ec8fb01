SELECT row_number() OVER (ORDER BY reply_count DESC, latest_reply DESC, message_id)::INT AS place, *
FROM (
    SELECT post.message_id, post.subject, left(post.body.content, 80) AS message_content,
        post.created_at, count(*) AS reply_count, max(reply.last_modified_at) AS latest_reply
    FROM newest_posts AS post
    JOIN newest_posts AS reply ON reply.reply_to_id = post.message_id
    WHERE post.reply_to_id IS NULL AND NOT post.removed AND NOT reply.removed
    GROUP BY ALL
)
QUALIFY place <= 10
