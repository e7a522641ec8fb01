WITH runs AS (
    SELECT feed, account, run_started_at,
        (epoch_us(max(fetched_at)) - epoch_us(run_started_at)) / 1e6 AS duration,
        duration > 0 AND count(nullif(body, '')) > 0 AS is_busy
    FROM api_pages
    GROUP BY feed, account, run_started_at
), recent AS (
    SELECT * FROM runs WHERE is_busy
    QUALIFY row_number() OVER (PARTITION BY feed, account ORDER BY run_started_at DESC) <= 5
)
SELECT feed, account, count(duration)::INT AS runs_used,
    least(1.5 * coalesce(max(duration), 0), 3600) AS lookback_seconds
FROM (SELECT DISTINCT feed, account FROM runs)
LEFT JOIN recent USING (feed, account)
GROUP BY ALL
