SELECT tag_webid, hour_start,
    unnest(['Count', 'Total', 'Average', 'Minimum', 'Maximum', 'Range', 'StdDev']) AS summary_type,
    unnest(figures) AS value
FROM (
    SELECT tag_webid, date_trunc('hour', ts) AS hour_start,
        [count(*), sum(value), avg(value), min(value), max(value), max(value) - min(value),
            stddev_samp(value)] AS figures
    FROM sensor_points
    GROUP BY ALL
)
