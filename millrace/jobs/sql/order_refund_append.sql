SELECT order_id, refund.id AS refund_id, shop, instant AS created_at, refund.note AS note,
    refund.restock
FROM (
    SELECT *, unnest(refunds) AS refund, generate_subscripts(refunds, 1) AS place FROM shop_orders
)
LEFT JOIN order_times ON written = refund.created_at
WHERE refund.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, refund.id ORDER BY fetched_at, delivery_id, place
) = 1
