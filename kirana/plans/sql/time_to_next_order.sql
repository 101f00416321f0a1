, bought AS (SELECT DISTINCT order_date AS day, customer_id FROM sales WHERE customer_id IS NOT NULL),
next_days AS (SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day FROM bought),
waits AS (SELECT coalesce(next_day, (SELECT max(day) FROM bought)) - day AS days, next_day IS NOT NULL AS ended FROM next_days),
lengths AS (SELECT DISTINCT days FROM waits WHERE ended),
counted AS (
  SELECT l.days, count(*) AS at_risk, count(*) FILTER (w.ended AND w.days = l.days) AS returned
  FROM lengths l JOIN waits w ON w.days >= l.days GROUP BY l.days)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days ROWS UNBOUNDED PRECEDING) AS still_waiting
FROM counted
