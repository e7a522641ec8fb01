SELECT session_start::DATE AS day, count(*) AS session_count,
    count(DISTINCT person_id) AS user_count,
    avg(seconds) AS avg_length_seconds, session_count / user_count AS sessions_per_user
FROM person_sessions
GROUP BY day
