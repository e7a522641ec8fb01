SELECT order_id, max(fetched_at) AS last_fetched_at,
    (ntile(4) OVER (ORDER BY max(fetched_at), order_id) - 1)::INT AS slice_no
FROM shop_orders
GROUP BY order_id
