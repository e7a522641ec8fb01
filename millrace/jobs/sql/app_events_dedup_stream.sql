SELECT DISTINCT uuid, event_type, event_time, server_upload_time, person_id FROM app_events
