SELECT app AS property_id, event_time::DATE AS day, coalesce(country, '(not set)') AS country,
    count(*) AS event_count, count(DISTINCT person_id) AS active_users,
    coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS total_revenue
FROM (SELECT DISTINCT * FROM app_events)
WHERE event_time::DATE BETWEEN '2025-03-01' AND '2025-03-31' AND platform IS DISTINCT FROM 'tv'
GROUP BY ALL
HAVING count(*) >= 5
