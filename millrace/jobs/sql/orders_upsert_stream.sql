SELECT order_id, delivery_id, shop, sequence AS updated_at, financial_status, fulfillment_status,
    TRY_CAST(total_price AS DECIMAL(18, 2)) AS total_price, customer.id AS customer_id,
    len(line_items)::INT AS line_count
FROM current_orders
