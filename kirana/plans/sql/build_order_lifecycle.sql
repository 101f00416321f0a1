, sold AS (
  SELECT order_id, min(order_date) AS order_date, count(*) AS lines, count(*) FILTER (cancelled) AS cancelled_lines,
         count(*) FILTER (returned) AS returned_lines, coalesce(sum(revenue) FILTER (NOT cancelled), 0) AS revenue
  FROM clean GROUP BY order_id),
shipped AS (
  SELECT order_id, arg_max(status, (event_ts, list_position(['SHIPPED', 'OUT_FOR_DELIVERY', 'DELIVERED', 'RETURNED', 'CANCELLED', 'UNKNOWN'], status))) AS courier_status,
         min(event_ts) FILTER (status = 'SHIPPED') AS shipped_at, min(event_ts) FILTER (status = 'DELIVERED') AS delivered_at
  FROM shipment_updates GROUP BY order_id),
states AS (
  SELECT refund_id, arg_max({'o': order_id, 's': status, 'a': refund_amount},
                            (updated_at, list_position(['REQUESTED', 'APPROVED', 'REJECTED', 'REFUNDED'], status))) AS last
  FROM refund_requests GROUP BY refund_id),
refunds AS (
  SELECT last.o AS order_id, count(*) FILTER (last.s IN ('REQUESTED', 'APPROVED')) AS open_refunds,
         round(coalesce(sum(CAST(last.a AS DECIMAL(24,6))) FILTER (last.s = 'REFUNDED'), 0), 2) AS paid_back
  FROM states GROUP BY 1)
SELECT order_id, order_date, lines, cancelled_lines, returned_lines, revenue, courier_status, shipped_at, delivered_at,
       coalesce(open_refunds, 0) AS open_refunds, coalesce(paid_back, 0) AS paid_back, revenue - coalesce(paid_back, 0) AS net_revenue
FROM sold LEFT JOIN shipped USING (order_id) LEFT JOIN refunds USING (order_id)
