SELECT tag_webid, date_trunc('minute', ts) AS minute_start, count(*) AS point_count,
    avg(value) AS value
FROM sensor_points
GROUP BY ALL
