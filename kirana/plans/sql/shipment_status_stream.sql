--standalone: latest courier status per order over all distinct messages.
WITH u AS (SELECT DISTINCT ON (event_id) * FROM shipment_updates)
SELECT order_id,
       arg_max(status, (event_ts, list_position(['SHIPPED', 'OUT_FOR_DELIVERY', 'DELIVERED', 'RETURNED', 'CANCELLED', 'UNKNOWN'], status))) AS status,
       max(event_ts) AS status_at,
       min(event_ts) FILTER (WHERE status = 'SHIPPED') AS shipped_at,
       min(event_ts) FILTER (WHERE status = 'DELIVERED') AS delivered_at,
       count(*) AS messages
FROM u GROUP BY order_id
