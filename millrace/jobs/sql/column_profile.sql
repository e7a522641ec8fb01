SELECT column_name, counts[1] AS row_count, counts[2] AS filled_count,
    counts[2] = 0 AS never_populated, counts[3] > 1 AS is_varying
FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM app_events)
UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
