--standalone: distinct timely messages per hourly event window and status.
WITH u AS (SELECT DISTINCT ON (event_id) * FROM shipment_updates
           WHERE epoch_us(received_at) - epoch_us(event_ts) <= 7200000000)
SELECT date_trunc('hour', event_ts) AS window_start, status, count(*) AS messages,
       count(DISTINCT order_id) AS orders
FROM u GROUP BY 1, 2
