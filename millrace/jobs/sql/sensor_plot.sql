SELECT tag_webid, ts, interval_no, value
FROM (
    SELECT *,
        ((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2025-03-14T00:00:00Z')) // 576000000)::INT
            AS interval_no
    FROM sensor_points
    WHERE ts >= '2025-03-14T00:00:00Z' AND ts < '2025-03-16T00:00:00Z'
)
WINDOW plotted AS (PARTITION BY tag_webid, interval_no)
QUALIFY 1 IN (
    row_number() OVER (plotted ORDER BY ts),
    row_number() OVER (plotted ORDER BY ts DESC),
    row_number() OVER (plotted ORDER BY value, ts),
    row_number() OVER (plotted ORDER BY value DESC, ts)
)
