SELECT member_id, min(snapshot_at) AS valid_from, arg_max_null(next_at, snapshot_at) AS valid_to,
    team_id, user_id, display_name, email, roles
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY member_id ORDER BY snapshot_at) AS version
    FROM (
        SELECT *, lag(snapshot_at) OVER member IS DISTINCT FROM previous_at
            OR lag(content) OVER member IS DISTINCT FROM content AS opens
        FROM listed_members
        WINDOW member AS (PARTITION BY member_id ORDER BY snapshot_at)
    )
)
GROUP BY member_id, version, team_id, user_id, display_name, email, roles
