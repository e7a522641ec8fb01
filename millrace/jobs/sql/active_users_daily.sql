SELECT day, coalesce(country, '(none)') AS segment, count(DISTINCT person_id) AS active_users,
    count(DISTINCT person_id) FILTER (day = first_day) AS new_users
FROM (SELECT *, min(day) OVER (PARTITION BY person_id) AS first_day FROM person_events)
GROUP BY ALL
