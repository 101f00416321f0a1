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
train AS (SELECT * FROM series WHERE complete AND period <= DATE '2024-12-01'),
per_month AS (
    SELECT category, month(period) AS s, regr_sxy(y, t) AS sxy, regr_sxx(y, t) AS sxx, avg(y) AS ybar, avg(t) AS tbar
    FROM train GROUP BY 1, 2
),
slope AS (SELECT category, CASE WHEN sum(sxx) <> 0 THEN sum(sxy) / sum(sxx) END AS b FROM per_month GROUP BY 1),
per_series AS (SELECT category, count(*) AS n, arg_max(t, period) AS t_last, max(period) AS p_last FROM train GROUP BY 1),
hs AS (SELECT unnest(range(1, 13)) AS h),
horizon AS (
    SELECT ps.*, CAST(h AS INT) AS h, CAST(DATE '2024-12-01' + to_months(CAST(h AS INT)) AS DATE) AS period
    FROM per_series ps, hs
)
SELECT g.category, 'trend_seasonal' AS model, DATE '2024-12-01' AS cutoff, g.period, g.h,
       CASE WHEN g.n >= 24 THEN (pm.ybar - sl.b * pm.tbar) + sl.b * (g.t_last + date_diff('month', g.p_last, g.period)) END AS yhat
FROM horizon g JOIN slope sl USING (category)
LEFT JOIN per_month pm ON pm.category = g.category AND pm.s = month(g.period)
