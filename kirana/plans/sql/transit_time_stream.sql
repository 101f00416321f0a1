--standalone: shipped-to-delivered hours per carrier and day from timely messages.
WITH u AS (SELECT DISTINCT ON (event_id) * FROM shipment_updates
           WHERE epoch_us(received_at) - epoch_us(event_ts) <= 86400000000),
per AS (
    SELECT order_id, min(event_ts) FILTER (WHERE status = 'SHIPPED') AS shipped,
           min(event_ts) FILTER (WHERE status = 'DELIVERED') AS delivered,
           arg_min_null(carrier, (event_ts, event_id)) FILTER (WHERE status = 'DELIVERED') AS carrier
    FROM u GROUP BY order_id
)
SELECT carrier, CAST(delivered AS DATE) AS delivered_date, count(*) AS orders,
       avg((epoch_us(delivered) - epoch_us(shipped)) / 3600000000.0) AS avg_hours,
       max((epoch_us(delivered) - epoch_us(shipped)) / 3600000000.0) AS max_hours
FROM per WHERE shipped IS NOT NULL AND delivered IS NOT NULL GROUP BY 1, 2
