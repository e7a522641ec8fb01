-- Each member of each listing, with the times of the listings before and after it.
SELECT DISTINCT *, to_json((team_id, user_id, display_name, email, roles)) AS content
FROM member_snapshots
JOIN (
    SELECT snapshot_at,
        lag(snapshot_at) OVER (ORDER BY snapshot_at) AS previous_at,
        lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
    FROM (SELECT DISTINCT snapshot_at FROM member_snapshots)
) USING (snapshot_at)
