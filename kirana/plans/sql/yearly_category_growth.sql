, src AS (SELECT * FROM sales WHERE category IS NOT NULL),
span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM src),
sums AS (SELECT category, CAST(date_trunc('year', order_date) AS DATE) AS period, sum(revenue) AS rev
         FROM src GROUP BY 1, 2),
firsts AS (SELECT category, min(period) AS first_p FROM sums GROUP BY category),
grid AS (
    SELECT f.category, CAST(g.p AS DATE) AS period
    FROM firsts f, span,
         LATERAL (SELECT unnest(generate_series(f.first_p, CAST(date_trunc('year', span.hi) AS DATE), INTERVAL 1 YEAR)) AS p) g
),
yearly AS (
    SELECT g.category, g.period, coalesce(s.rev, 0) AS rev,
           g.period >= span.lo AND CAST(g.period + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) <= span.hi AS complete
    FROM grid g CROSS JOIN span LEFT JOIN sums s ON s.category = g.category AND s.period = g.period
)
SELECT category, period, CAST(rev AS DECIMAL(18,2)) AS revenue,
       CASE WHEN lag(rev) OVER w <> 0 THEN CAST(rev - lag(rev) OVER w AS DOUBLE) / CAST(lag(rev) OVER w AS DOUBLE) END AS growth,
       complete
FROM yearly WINDOW w AS (PARTITION BY category ORDER BY period)
