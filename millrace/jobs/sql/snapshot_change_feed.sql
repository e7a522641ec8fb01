SELECT coalesce(newer.snapshot_at, older.next_at) AS snapshot_at,
    coalesce(newer.member_id, older.member_id) AS member_id,
    CASE WHEN older.member_id IS NULL THEN 'insert'
        WHEN newer.member_id IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    list_filter([
        CASE WHEN older.display_name IS DISTINCT FROM newer.display_name THEN 'display_name' END,
        CASE WHEN older.email IS DISTINCT FROM newer.email THEN 'email' END,
        CASE WHEN older.roles IS DISTINCT FROM newer.roles THEN 'roles' END,
        CASE WHEN older.team_id IS DISTINCT FROM newer.team_id THEN 'team_id' END,
        CASE WHEN older.user_id IS DISTINCT FROM newer.user_id THEN 'user_id' END
    ], lambda name: name IS NOT NULL AND older.member_id = newer.member_id) AS changed_columns
FROM (SELECT * FROM listed_members WHERE next_at IS NOT NULL) AS older
FULL JOIN listed_members AS newer
    ON newer.snapshot_at = older.next_at AND newer.member_id = older.member_id
WHERE older.content IS DISTINCT FROM newer.content
