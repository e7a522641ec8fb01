SELECT person_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS seconds
FROM (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY person_id ORDER BY event_time)
        AS no
    FROM (
        SELECT *, epoch_us(event_time)
            - lag(epoch_us(event_time)) OVER (PARTITION BY person_id ORDER BY event_time) AS pause
        FROM person_events
    )
)
GROUP BY person_id, no
