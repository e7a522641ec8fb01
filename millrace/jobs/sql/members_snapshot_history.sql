SELECT member_id, valid_from, valid_to, valid_to IS NULL AS is_current,
    team_id, user_id, display_name, email, roles
FROM member_versions
