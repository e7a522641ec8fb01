SELECT tag_webid, ts, value FROM sensor_values
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tag_webid, ts ORDER BY reading_id DESC) = 1
    AND isfinite(value) AND good IS NOT FALSE
