-- The instant of every text in the orders that is a valid ISO time.
SELECT written, TRY_CAST(written AS TIMESTAMPTZ) AS instant
FROM (
    SELECT updated_at AS written FROM shop_orders
    UNION SELECT unnest(refunds).created_at FROM shop_orders
    UNION SELECT unnest(fulfillments).updated_at FROM shop_orders
)
WHERE instant IS NOT NULL AND regexp_full_match(
    written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
)
