SELECT delivery_id, order_id, fetched_at,
    CASE WHEN lag(content) OVER arrival IS NULL THEN 'new'
        WHEN lag(updated_at) OVER arrival IS NOT DISTINCT FROM updated_at THEN 'changed_same_cursor'
        ELSE 'changed' END AS reason
FROM (
    SELECT DISTINCT delivery_id, order_id, fetched_at, updated_at,
        to_json((shop, created_at, updated_at, financial_status, fulfillment_status, currency,
            total_price, note, customer, line_items, refunds, fulfillments)) AS content
    FROM shop_orders
)
WINDOW arrival AS (PARTITION BY order_id ORDER BY fetched_at, delivery_id)
QUALIFY lag(content) OVER arrival IS DISTINCT FROM content
