SELECT tag_webid, ts, value, epoch_us(ts) AS micros,
    lead(epoch_us(ts)) OVER tag AS next_micros, lead(value) OVER tag AS next_value
FROM sensor_points
WINDOW tag AS (PARTITION BY tag_webid ORDER BY ts)
