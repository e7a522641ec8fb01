SELECT frame_webid, tag_webid, count(*) AS point_count, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS avg_value
FROM frame_tags JOIN sensor_points USING (tag_webid)
WHERE ts >= start_time AND (ts < end_time OR end_time IS NULL)
GROUP BY ALL
