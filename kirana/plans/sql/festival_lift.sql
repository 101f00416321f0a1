, span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM sales),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
daily AS (
    SELECT days.d, CAST(coalesce(sum(s.revenue), 0) AS DOUBLE) AS y
    FROM days LEFT JOIN sales s ON s.order_date = days.d GROUP BY days.d
),
window_days AS (
    SELECT DISTINCT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d
    FROM festival_calendar
),
cal AS (SELECT f.* FROM festival_calendar f, span WHERE f.start_date >= span.lo AND f.end_date <= span.hi),
inside AS (
    SELECT c.festival_id, avg(daily.y) AS window_mean
    FROM cal c JOIN daily ON daily.d BETWEEN c.start_date AND c.end_date GROUP BY c.festival_id
),
base AS (
    SELECT c.festival_id, count(*) AS n, avg(daily.y) AS baseline_mean
    FROM cal c JOIN daily ON daily.d BETWEEN c.start_date - 28 AND c.start_date - 1
    WHERE daily.d NOT IN (SELECT d FROM window_days)
    GROUP BY c.festival_id
)
SELECT c.festival_id, c.festival, c.year, i.window_mean, CAST(coalesce(b.n, 0) AS INT) AS baseline_days,
       b.baseline_mean,
       CASE WHEN coalesce(b.n, 0) > 0 AND b.baseline_mean <> 0 THEN i.window_mean / b.baseline_mean - 1 END AS lift
FROM cal c LEFT JOIN inside i USING (festival_id) LEFT JOIN base b USING (festival_id)
