SELECT member_id, team_id, user_id, display_name, email, roles, valid_from AS changed_at
FROM member_versions
WHERE valid_to IS NULL
