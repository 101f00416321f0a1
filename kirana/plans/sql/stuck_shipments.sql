--standalone: shipped orders with no final status ten days after shipping.
WITH u AS (SELECT DISTINCT ON (event_id) * FROM shipment_updates),
as_of AS (SELECT max(received_at) AS as_of FROM shipment_updates),
per AS (
    SELECT order_id, min(event_ts) FILTER (WHERE status = 'SHIPPED') AS shipped_at,
           count(*) FILTER (WHERE status IN ('DELIVERED', 'RETURNED', 'CANCELLED')) AS finals,
           arg_max(status, (event_ts, list_position(['SHIPPED', 'OUT_FOR_DELIVERY', 'UNKNOWN'], status))) AS last_status
    FROM u GROUP BY order_id
)
SELECT order_id, shipped_at, last_status,
       CAST(floor((epoch_us(as_of) - epoch_us(shipped_at)) / 86400000000) AS BIGINT) AS days_waiting
FROM per, as_of
WHERE shipped_at IS NOT NULL AND finals = 0 AND epoch_us(as_of) - epoch_us(shipped_at) > 240 * 3600000000
