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
    SELECT f.fold, f.cutoff, c.category, c.period, CASE WHEN c.period <= f.cutoff THEN 'train' ELSE 'test' END AS role, c.y
    FROM folds f JOIN c ON c.period <= f.cutoff + to_months(12)
)
SELECT * FROM rows_f r
WHERE EXISTS (SELECT 1 FROM rows_f x WHERE x.fold = r.fold AND x.category = r.category AND x.role = 'train')
