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
    SELECT g.category, g.period, CAST(coalesce(s.rev, 0) AS DOUBLE) AS y,
           g.period >= span.lo AND CAST(g.period + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) <= span.hi AS complete
    FROM grid g CROSS JOIN span LEFT JOIN sums s ON s.category = g.category AND s.period = g.period
),
lagged AS (
    SELECT a.category, a.period, a.y, a.complete, m.y AS prev_m, yy.y AS prev_y
    FROM series a
    LEFT JOIN series m ON m.category = a.category AND m.period = CAST(a.period - INTERVAL 1 MONTH AS DATE)
    LEFT JOIN series yy ON yy.category = a.category AND yy.period = CAST(a.period - INTERVAL 12 MONTH AS DATE)
)
SELECT category, period, y, y - prev_m AS mom_change,
       CASE WHEN prev_m <> 0 THEN (y - prev_m) / prev_m END AS mom_growth,
       y - prev_y AS yoy_change, CASE WHEN prev_y <> 0 THEN (y - prev_y) / prev_y END AS yoy_growth, complete
FROM lagged
