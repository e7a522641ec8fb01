SELECT order_id, position::INT AS position, child.id AS fulfillment_id, shop,
    instant AS updated_at, child.status, child.tracking_number
FROM (
    SELECT *, unnest(fulfillments) AS child, generate_subscripts(fulfillments, 1) - 1 AS position
    FROM current_orders
    WHERE sequence BETWEEN '2025-03-16T00:00:00Z' AND '2025-03-31T00:00:00Z'
)
LEFT JOIN order_times ON written = child.updated_at
WHERE child.id IS NOT NULL
    AND coalesce(instant > '2025-03-16T00:00:00Z' AND instant <= '2025-03-31T00:00:00Z', true)
