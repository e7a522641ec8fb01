SELECT DISTINCT *, event_time::DATE AS day FROM app_events
WHERE person_id IS NOT NULL AND event_time IS NOT NULL
