SELECT tag_webid, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM sensor_values
GROUP BY tag_webid
