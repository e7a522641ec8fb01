SELECT tag_webid, grid.ts,
    CASE WHEN grid.ts = stretch.ts THEN value
        ELSE value + (next_value - value) * ((epoch_us(grid.ts) - micros) / (next_micros - micros))
    END AS value
FROM (
    SELECT tag_webid,
        unnest(generate_series(date_trunc('minute', min(ts)), max(ts), INTERVAL 1 MINUTE)) AS ts
    FROM sensor_points
    GROUP BY tag_webid
) AS grid
ASOF JOIN sensor_stretches AS stretch USING (tag_webid, ts)
