, src AS (SELECT * FROM sales WHERE category IS NOT NULL),
span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM src),
sums AS (SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS period, sum(revenue) AS rev
         FROM src GROUP BY 1, 2),
firsts AS (SELECT category, min(period) AS first_p FROM sums GROUP BY category),
grid AS (
    SELECT f.category, CAST(g.p AS DATE) AS period
    FROM firsts f, span,
         LATERAL (SELECT unnest(generate_series(f.first_p, CAST(date_trunc('month', span.hi) AS DATE), INTERVAL 1 MONTH)) AS p) g
),
series AS (
    SELECT g.category, g.period,
           date_diff('month', CAST(date_trunc('month', span.lo) AS DATE), g.period) AS t,
           CAST(coalesce(s.rev, 0) AS DOUBLE) AS y,
           g.period >= span.lo AND CAST(g.period + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) <= span.hi AS complete
    FROM grid g CROSS JOIN span LEFT JOIN sums s ON s.category = g.category AND s.period = g.period
),
train AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY period) AS i
          FROM series WHERE complete AND period <= DATE '2024-12-01'),
stats AS (SELECT category, count(*) AS n, arg_max(y, period) AS y_last, arg_min(y, period) AS y_first, avg(y) AS y_mean
          FROM train GROUP BY category),
hs AS (SELECT unnest(range(1, 13)) AS h),
models AS (SELECT unnest(['naive', 'seasonal_naive', 'mean', 'drift']) AS model)
SELECT s.category, m.model, DATE '2024-12-01' AS cutoff, CAST(DATE '2024-12-01' + to_months(CAST(h AS INT)) AS DATE) AS period,
       CAST(h AS INT) AS h,
       CASE m.model WHEN 'naive' THEN y_last
                    WHEN 'seasonal_naive' THEN (SELECT t.y FROM train t WHERE t.category = s.category AND t.i = s.n + h - 12 AND s.n >= 12)
                    WHEN 'mean' THEN y_mean
                    WHEN 'drift' THEN CASE WHEN n > 1 THEN y_last + h * (y_last - y_first) / (n - 1) END END AS yhat
FROM stats s, hs, models m
