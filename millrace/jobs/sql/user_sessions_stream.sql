SELECT person_id, session_start, session_end, event_count FROM person_sessions
