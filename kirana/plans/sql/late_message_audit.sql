--standalone: lateness of every courier message row, copies included.
SELECT carrier, CAST(event_ts AS DATE) AS event_date, count(*) AS messages,
       count(*) - count(DISTINCT event_id) AS copies,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 3600000000) AS late,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) < 0) AS early,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_lag_s
FROM shipment_updates GROUP BY 1, 2
