SELECT order_id, position::INT AS position, shop, currency, customer.id AS customer_id,
    line.id AS line_id, line.sku, line.quantity, TRY_CAST(line.price AS DECIMAL(18, 2)) AS price
FROM (
    SELECT *, unnest(line_items) AS line, generate_subscripts(line_items, 1) - 1 AS position
    FROM current_orders
)
WHERE line IS NOT NULL
