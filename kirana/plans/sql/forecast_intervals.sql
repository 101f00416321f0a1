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
c AS (SELECT * FROM series WHERE complete),
l AS (SELECT max(period) AS l FROM c),
folds AS (SELECT CAST(f AS INT) AS fold, CAST(l - to_months(CAST(12 + 6 * (3 - f) AS INT)) AS DATE) AS cutoff
          FROM l, range(1, 4) AS r(f)),
rows_f AS (
    SELECT f.fold, f.cutoff, c.category, c.period, c.t, CASE WHEN c.period <= f.cutoff THEN 'train' ELSE 'test' END AS role, c.y
    FROM folds f JOIN c ON c.period <= f.cutoff + to_months(12)
),
splits AS (
    SELECT * FROM rows_f r
    WHERE EXISTS (SELECT 1 FROM rows_f x WHERE x.fold = r.fold AND x.category = r.category AND x.role = 'train')
),
train AS (SELECT *, row_number() OVER (PARTITION BY fold, category ORDER BY period) AS i FROM splits WHERE role = 'train'),
stats AS (
    SELECT fold, category, any_value(cutoff) AS cutoff, count(*) AS n, arg_max(y, period) AS y_last,
           arg_min(y, period) AS y_first, avg(y) AS y_mean, arg_max(t, period) AS t_last, max(period) AS p_last
    FROM train GROUP BY 1, 2
),
hs AS (SELECT CAST(unnest(range(1, 13)) AS INT) AS h),
per_month AS (
    SELECT fold, category, month(period) AS s, regr_sxy(y, t) AS sxy, regr_sxx(y, t) AS sxx, avg(y) AS ybar, avg(t) AS tbar
    FROM train GROUP BY 1, 2, 3
),
slope AS (SELECT fold, category, CASE WHEN sum(sxx) <> 0 THEN sum(sxy) / sum(sxx) END AS b FROM per_month GROUP BY 1, 2),
base_fc AS (
    SELECT s.fold, s.category, m.model, CAST(s.cutoff + to_months(h) AS DATE) AS period, h,
           CASE m.model WHEN 'naive' THEN y_last
                WHEN 'seasonal_naive' THEN (SELECT t.y FROM train t WHERE t.fold = s.fold AND t.category = s.category
                                             AND t.i = s.n + h - 12 AND s.n >= 12)
                WHEN 'mean' THEN y_mean
                WHEN 'drift' THEN CASE WHEN n > 1 THEN y_last + h * (y_last - y_first) / (n - 1) END END AS yhat
    FROM stats s, hs, (SELECT unnest(['naive', 'seasonal_naive', 'mean', 'drift']) AS model) m
),
trend_fc AS (
    SELECT s.fold, s.category, 'trend_seasonal' AS model, CAST(s.cutoff + to_months(h) AS DATE) AS period, h,
           CASE WHEN s.n >= 24 THEN (pm.ybar - sl.b * pm.tbar)
                + sl.b * (s.t_last + date_diff('month', s.p_last, CAST(s.cutoff + to_months(h) AS DATE))) END AS yhat
    FROM stats s CROSS JOIN hs JOIN slope sl ON sl.fold = s.fold AND sl.category = s.category
    LEFT JOIN per_month pm ON pm.fold = s.fold AND pm.category = s.category
         AND pm.s = month(CAST(s.cutoff + to_months(h) AS DATE))
),
fc AS (SELECT * FROM base_fc UNION ALL SELECT * FROM trend_fc),
bt AS (
    SELECT t.fold, t.category, t.period, t.y, f.model, f.yhat
    FROM splits t JOIN fc f ON f.fold = t.fold AND f.category = t.category AND f.period = t.period
    WHERE t.role = 'test'
),
scores AS (
    SELECT category, model, count(*) AS test_rows, count(yhat) AS scored, avg(abs(yhat - y)) AS mae FROM bt
    GROUP BY 1, 2
),
selected AS (
    SELECT *, (scored = test_rows AND test_rows > 0 AND mae IS NOT NULL)
              AND row_number() OVER (PARTITION BY category ORDER BY
                  CASE WHEN scored = test_rows AND test_rows > 0 AND mae IS NOT NULL THEN 0 ELSE 1 END,
                  mae NULLS LAST, model) = 1 AS best
    FROM scores
),
train24 AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY period) AS i
            FROM series WHERE complete AND period <= DATE '2024-12-01'),
st24 AS (SELECT category, count(*) AS n, arg_max(y, period) AS y_last, arg_min(y, period) AS y_first, avg(y) AS y_mean,
                arg_max(t, period) AS t_last, max(period) AS p_last
         FROM train24 GROUP BY category),
pm24 AS (SELECT category, month(period) AS s, regr_sxy(y, t) AS sxy, regr_sxx(y, t) AS sxx, avg(y) AS ybar, avg(t) AS tbar
         FROM train24 GROUP BY 1, 2),
sl24 AS (SELECT category, CASE WHEN sum(sxx) <> 0 THEN sum(sxy) / sum(sxx) END AS b FROM pm24 GROUP BY 1),
final_fc AS (
    SELECT s.category, m.model, CAST(DATE '2024-12-01' + to_months(h) AS DATE) AS period, h,
           CASE m.model WHEN 'naive' THEN y_last
                WHEN 'seasonal_naive' THEN (SELECT t.y FROM train24 t WHERE t.category = s.category AND t.i = s.n + h - 12 AND s.n >= 12)
                WHEN 'mean' THEN y_mean
                WHEN 'drift' THEN CASE WHEN n > 1 THEN y_last + h * (y_last - y_first) / (n - 1) END END AS yhat
    FROM st24 s, hs, (SELECT unnest(['naive', 'seasonal_naive', 'mean', 'drift']) AS model) m
    UNION ALL
    SELECT s.category, 'trend_seasonal', CAST(DATE '2024-12-01' + to_months(h) AS DATE), h,
           CASE WHEN s.n >= 24 THEN (pm.ybar - sl.b * pm.tbar)
                + sl.b * (s.t_last + date_diff('month', s.p_last, CAST(DATE '2024-12-01' + to_months(h) AS DATE))) END
    FROM st24 s CROSS JOIN hs JOIN sl24 sl USING (category)
    LEFT JOIN pm24 pm ON pm.category = s.category AND pm.s = month(CAST(DATE '2024-12-01' + to_months(h) AS DATE))
),
resid AS (
    SELECT category, model, count(*) AS n_res, quantile_cont(y - yhat, 0.1) AS q10, quantile_cont(y - yhat, 0.9) AS q90
    FROM bt WHERE yhat IS NOT NULL GROUP BY 1, 2
),
bounded AS (
    SELECT f.category, f.model, f.period, f.h, f.yhat,
           CASE WHEN f.yhat IS NOT NULL AND coalesce(r.n_res, 0) >= 5 THEN f.yhat + r.q10 END AS lower,
           CASE WHEN f.yhat IS NOT NULL AND coalesce(r.n_res, 0) >= 5 THEN f.yhat + r.q90 END AS upper
    FROM final_fc f LEFT JOIN resid r USING (category, model)
)
SELECT * FROM bounded
