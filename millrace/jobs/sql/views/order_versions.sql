-- The deliveries of an order whose updated_at is a valid ISO time, which becomes their sequence.
SELECT DISTINCT shop_orders.*, instant AS sequence
FROM shop_orders JOIN order_times ON written = updated_at
