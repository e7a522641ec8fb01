SELECT DISTINCT frame.webid AS frame_webid, tag.webid AS tag_webid, start_time, end_time
FROM event_frames AS frame
JOIN plant_elements AS tag ON tag.parent_webid = frame.primary_element_webid
WHERE start_time IS NOT NULL
