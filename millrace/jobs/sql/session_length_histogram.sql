SELECT bucket, count(seconds) AS session_count
FROM (
    VALUES ('0s-60s', 0, 60), ('60s-300s', 60, 300), ('300s-600s', 300, 600),
        ('600s-1800s', 600, 1800), ('1800s-3600s', 1800, 3600), ('3600s-86400s', 3600, 86400),
        ('86400s+', 86400, 1e300)
) AS buckets(bucket, low, high)
LEFT JOIN person_sessions ON seconds >= low AND seconds < high
GROUP BY bucket
