SELECT tag_webid, ts, value, state_name, coalesce(good, true) AS good
FROM sensor_values
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tag_webid ORDER BY ts DESC, reading_id DESC) = 1
