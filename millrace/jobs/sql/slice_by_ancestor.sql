SELECT l_orderkey, l_linenumber, l_partkey, o_orderdate::TIMESTAMPTZ AS ancestor_cursor,
    greatest(max(ancestor_cursor) OVER (), TIMESTAMPTZ '1998-01-01T00:00:00Z') AS next_watermark
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
WHERE ancestor_cursor > TIMESTAMPTZ '1998-01-01T00:00:00Z' - INTERVAL 3600 SECONDS
