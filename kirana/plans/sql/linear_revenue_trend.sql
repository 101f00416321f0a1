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
    SELECT g.category, CAST(date_diff('month', CAST(date_trunc('month', span.lo) AS DATE), g.period) AS DOUBLE) AS t,
           CAST(coalesce(s.rev, 0) AS DOUBLE) AS y
    FROM grid g CROSS JOIN span LEFT JOIN sums s ON s.category = g.category AND s.period = g.period
    WHERE g.period >= span.lo AND CAST(g.period + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) <= span.hi
)
SELECT category, count(*) AS points,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, t) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, t) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, t) END AS r2
FROM series GROUP BY category
