--standalone
WITH timely AS (SELECT DISTINCT order_id, event_ts, status FROM shipment_updates WHERE received_at <= event_ts + INTERVAL 24 HOUR),
ends AS (SELECT order_id, min(event_ts) FILTER (status IN ('DELIVERED', 'RETURNED', 'CANCELLED')) AS ended FROM timely GROUP BY order_id),
moments AS (
  SELECT order_id, event_ts, max(list_position(['SHIPPED', 'OUT_FOR_DELIVERY', 'UNKNOWN'], status)) AS place,
         lead(event_ts) OVER (PARTITION BY order_id ORDER BY event_ts) AS following
  FROM timely GROUP BY order_id, event_ts),
silent AS (
  SELECT order_id, min(event_ts) AS since, arg_min(place, event_ts) AS place FROM moments JOIN ends USING (order_id)
  WHERE (ended IS NULL OR event_ts < ended) AND (following IS NULL OR following > event_ts + INTERVAL 96 HOUR) GROUP BY order_id)
SELECT order_id, since AS silent_since, ['SHIPPED', 'OUT_FOR_DELIVERY', 'UNKNOWN'][place] AS last_status, since + INTERVAL 96 HOUR AS alert_at
FROM silent WHERE since + INTERVAL 120 HOUR <= (SELECT max(received_at) FROM shipment_updates)
