WITH pieces AS (
    SELECT *,
        least(next_micros, (hour_no + 1) * 3600000000) - greatest(micros, hour_no * 3600000000)
            AS held
    FROM (
        SELECT *, unnest(generate_series(micros // 3600000000, next_micros // 3600000000))
            AS hour_no
        FROM sensor_stretches
    )
), summaries AS (
    SELECT tag_webid, to_timestamp(hour_no * 3600) AS hour_start,
        sum(held) / 1e6 AS covered_seconds,
        [sum(value * held) / sum(held), sum(value * held) / 86400e6, min(value), max(value)]
            AS figures
    FROM pieces
    WHERE held > 0
    GROUP BY ALL
)
SELECT tag_webid, hour_start, unnest(['Average', 'Total', 'Minimum', 'Maximum']) AS summary_type,
    unnest(figures) AS value, covered_seconds
FROM summaries
