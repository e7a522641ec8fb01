SELECT uuid, event_type, event_time, server_upload_time, person_id, app, event_properties
FROM app_events
