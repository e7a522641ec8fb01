SELECT member_id, snapshot_at AS last_seen_at, team_id, user_id, display_name, email, roles
FROM member_snapshots
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY snapshot_at DESC) = 1
