--standalone
WITH m AS (SELECT DISTINCT ON (event_id) * FROM shipment_updates),
shipped AS (
  SELECT order_id, carrier, hub_city, CAST(event_ts AS DATE) AS ship_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_ts, event_id) AS k FROM m WHERE status = 'SHIPPED')
  WHERE k = 1),
delivered AS (SELECT order_id, CAST(min(event_ts) AS DATE) AS done FROM m WHERE status = 'DELIVERED' GROUP BY order_id),
promised AS (
  SELECT s.*, d.done,
    (SELECT p.promised_days FROM carrier_promises p
     WHERE p.carrier = s.carrier AND p.hub_city = s.hub_city AND p.valid_from <= s.ship_date
     ORDER BY p.valid_from DESC, p.promised_days LIMIT 1) AS days
  FROM shipped s LEFT JOIN delivered d USING (order_id)),
judged AS (
  SELECT *, ship_date + days AS due, (SELECT CAST(max(received_at) AS DATE) FROM shipment_updates) AS last_day FROM promised)
SELECT CAST(date_trunc('month', ship_date) AS DATE) AS ship_month, hub_city, carrier, count(*) AS orders,
  count(*) FILTER (WHERE days IS NULL) AS no_promise,
  count(*) FILTER (WHERE done <= due) AS on_time,
  count(*) FILTER (WHERE done > due OR (done IS NULL AND due < last_day)) AS late,
  count(*) FILTER (WHERE done <= due)
    / nullif(count(*) FILTER (WHERE done <= due OR done > due OR (done IS NULL AND due < last_day)), 0) AS on_time_share
FROM judged GROUP BY ALL
