, u AS (SELECT DISTINCT ON (event_id) * FROM shipment_updates),
courier AS (
    SELECT order_id,
           arg_max(status, (event_ts, list_position(['SHIPPED', 'OUT_FOR_DELIVERY', 'DELIVERED', 'RETURNED', 'CANCELLED', 'UNKNOWN'], status))) AS courier_status
    FROM u GROUP BY order_id
),
extract AS (
    SELECT order_id,
           CASE WHEN bool_and(cancelled) THEN 'Cancelled' WHEN bool_or(returned) THEN 'Returned'
                WHEN bool_or(coalesce(order_status = 'Delivered', FALSE)) THEN 'Delivered' END AS extract_status
    FROM clean GROUP BY order_id
)
SELECT e.order_id, e.extract_status, c.courier_status,
       coalesce((e.extract_status = 'Cancelled' AND c.courier_status = 'CANCELLED')
                OR (e.extract_status = 'Returned' AND c.courier_status = 'RETURNED')
                OR (e.extract_status = 'Delivered' AND c.courier_status IN ('DELIVERED', 'RETURNED')), FALSE) AS agrees
FROM extract e JOIN courier c USING (order_id)
