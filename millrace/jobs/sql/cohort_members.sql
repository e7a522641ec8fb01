SELECT 'buyers' AS cohort_id, person_id FROM person_events WHERE event_type = 'purchase'
UNION SELECT 'power_users', person_id FROM person_events GROUP BY person_id HAVING count(*) >= 50
UNION SELECT 'multi_platform', person_id FROM person_events
GROUP BY person_id HAVING count(DISTINCT platform) >= 2
UNION SELECT 'dormant', person_id FROM person_events
GROUP BY person_id HAVING max(event_time) < '2025-03-24T00:00:00Z'
