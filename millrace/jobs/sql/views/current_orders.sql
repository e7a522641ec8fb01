SELECT * FROM order_versions
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sequence DESC, delivery_id DESC) = 1
