--recursive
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
train AS (
    SELECT category, y, row_number() OVER (PARTITION BY category ORDER BY period) - 1 AS i
    FROM series WHERE complete AND period <= DATE '2024-12-01'
),
sizes AS (SELECT category, count(*) AS n FROM train GROUP BY category),
init AS (
    SELECT category, avg(y) FILTER (WHERE i < 12) AS mu1, avg(y) FILTER (WHERE i >= 12 AND i < 24) AS mu2
    FROM train GROUP BY category
),
start AS (
    SELECT i.category, (mu2 - mu1) / 12 AS trend, mu1 + (mu2 - mu1) / 12 * 5.5 AS level,
           list(t.y - mu1 - (mu2 - mu1) / 12 * (t.i - 5.5) ORDER BY t.i) AS seas
    FROM init i JOIN train t ON t.category = i.category AND t.i < 12
    GROUP BY i.category, mu1, mu2
),
hw AS (
    -- seas holds the last twelve seasonal states, oldest first.
    SELECT category, 11 AS t, level, trend, seas FROM start
    UNION ALL
    SELECT h.category, h.t + 1,
           0.3 * (x.y - h.seas[1]) + 0.7 * (h.level + h.trend),
           0.1 * ((0.3 * (x.y - h.seas[1]) + 0.7 * (h.level + h.trend)) - h.level) + 0.9 * h.trend,
           list_append(h.seas[2:], 0.2 * (x.y - h.level - h.trend) + 0.8 * h.seas[1])
    FROM hw h JOIN train x ON x.category = h.category AND x.i = h.t + 1
),
final_state AS (
    SELECT h.* FROM hw h JOIN sizes s ON s.category = h.category AND h.t = s.n - 1
),
hw_fc AS (
    SELECT s.category, 'holt_winters' AS model, DATE '2024-12-01' AS cutoff,
           CAST(DATE '2024-12-01' + to_months(CAST(hh AS INT)) AS DATE) AS period, CAST(hh AS INT) AS h,
           CASE WHEN s.n >= 24 THEN f.level + hh * f.trend + f.seas[CAST(hh AS INT)] END AS yhat
    FROM sizes s CROSS JOIN range(1, 13) AS r(hh) LEFT JOIN final_state f ON f.category = s.category
)
,
hs AS (SELECT CAST(unnest(range(1, 13)) AS INT) AS h),
train24 AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY period) AS i
            FROM series WHERE complete AND period <= DATE '2024-12-01'),
st24 AS (SELECT category, count(*) AS n, arg_max(y, period) AS y_last, arg_min(y, period) AS y_first, avg(y) AS y_mean,
                arg_max(t, period) AS t_last, max(period) AS p_last
         FROM train24 GROUP BY category),
pm24 AS (SELECT category, month(period) AS s, regr_sxy(y, t) AS sxy, regr_sxx(y, t) AS sxx, avg(y) AS ybar, avg(t) AS tbar
         FROM train24 GROUP BY 1, 2),
sl24 AS (SELECT category, CASE WHEN sum(sxx) <> 0 THEN sum(sxy) / sum(sxx) END AS b FROM pm24 GROUP BY 1),
closed_fc AS (
    SELECT s.category, m.model, CAST(DATE '2024-12-01' + to_months(h) AS DATE) AS period,
           CASE m.model WHEN 'naive' THEN y_last
                WHEN 'seasonal_naive' THEN (SELECT t.y FROM train24 t WHERE t.category = s.category AND t.i = s.n + h - 12 AND s.n >= 12)
                WHEN 'mean' THEN y_mean
                WHEN 'drift' THEN CASE WHEN n > 1 THEN y_last + h * (y_last - y_first) / (n - 1) END END AS yhat
    FROM st24 s, hs, (SELECT unnest(['naive', 'seasonal_naive', 'mean', 'drift']) AS model) m
    UNION ALL
    SELECT s.category, 'trend_seasonal', CAST(DATE '2024-12-01' + to_months(h) AS DATE),
           CASE WHEN s.n >= 24 THEN (pm.ybar - sl.b * pm.tbar)
                + sl.b * (s.t_last + date_diff('month', s.p_last, CAST(DATE '2024-12-01' + to_months(h) AS DATE))) END
    FROM st24 s CROSS JOIN hs JOIN sl24 sl USING (category)
    LEFT JOIN pm24 pm ON pm.category = s.category AND pm.s = month(CAST(DATE '2024-12-01' + to_months(h) AS DATE))
),
all_fc AS (SELECT category, model, period, yhat FROM closed_fc UNION ALL SELECT category, model, period, yhat FROM hw_fc),
scored AS (
    SELECT f.category, f.model, f.yhat, a.y,
           CASE WHEN f.yhat IS NOT NULL AND a.y IS NOT NULL THEN f.yhat - a.y END AS e
    FROM all_fc f LEFT JOIN series a ON a.category = f.category AND a.period = f.period AND a.complete
)
SELECT category, model, count(e) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias,
       avg(abs(e) / abs(y)) FILTER (WHERE e IS NOT NULL AND y <> 0) AS mape,
       CASE WHEN sum(abs(y)) FILTER (WHERE e IS NOT NULL) <> 0
            THEN sum(abs(e)) / sum(abs(y)) FILTER (WHERE e IS NOT NULL) END AS wape,
       CASE WHEN var_pop(y) FILTER (WHERE e IS NOT NULL) * count(e) <> 0
            THEN 1 - sum(e * e) / (var_pop(y) FILTER (WHERE e IS NOT NULL) * count(e)) END AS r2
FROM scored GROUP BY category, model
