SELECT DISTINCT webid AS frame_webid, element_webid,
    CASE WHEN element_webid = primary_element_webid THEN 'primary' ELSE 'referenced' END
        AS relationship_type,
    start_time, end_time
FROM (
    SELECT *, primary_element_webid AS element_webid FROM event_frames
    UNION ALL SELECT *, unnest(referenced_element_webids) FROM event_frames
)
WHERE element_webid <> ''
