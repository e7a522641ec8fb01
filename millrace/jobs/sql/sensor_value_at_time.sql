SELECT frame_webid, probe.tag_webid, start_time AS query_time, ts AS previous_ts,
    value AS previous_value,
    CASE WHEN ts = start_time THEN value
        ELSE value + (next_value - value)
            * ((epoch_us(start_time) - micros) / (next_micros - micros))
    END AS interpolated_value
FROM (SELECT * FROM frame_tags WHERE tag_webid IN (SELECT tag_webid FROM sensor_points)) AS probe
ASOF LEFT JOIN sensor_stretches AS stretch
    ON stretch.tag_webid = probe.tag_webid AND start_time >= ts
