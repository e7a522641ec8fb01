SELECT order_id, sequence AS updated_at, delivery_id, shop, financial_status, fulfillment_status,
    total_price, currency, customer.id AS customer_id, customer.email AS customer_email,
    customer.first_name AS customer_first_name, customer.last_name AS customer_last_name,
    to_json(line_items)::VARCHAR AS line_items_json, to_json(refunds)::VARCHAR AS refunds_json,
    to_json(fulfillments)::VARCHAR AS fulfillments_json
FROM current_orders
