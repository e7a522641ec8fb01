WITH counting AS (
    SELECT *, to_json([financial_status, fulfillment_status, total_price]) AS tracked
    FROM order_versions
    QUALIFY row_number() OVER (PARTITION BY order_id, sequence ORDER BY delivery_id DESC) = 1
), opening AS (
    SELECT * FROM counting
    QUALIFY lag(tracked) OVER (PARTITION BY order_id ORDER BY sequence) IS DISTINCT FROM tracked
)
SELECT order_id, sequence AS valid_from,
    lead(sequence) OVER (PARTITION BY order_id ORDER BY sequence) AS valid_to,
    valid_to IS NULL AS is_current, financial_status, fulfillment_status, total_price
FROM opening
