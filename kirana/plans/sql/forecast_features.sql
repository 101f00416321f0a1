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
c AS (SELECT category, period, t, y, row_number() OVER (PARTITION BY category ORDER BY period) AS i
      FROM series WHERE complete),
hs AS (SELECT unnest(range(1, 4)) AS h)
SELECT o.category, o.period AS origin, CAST(h AS INT) AS h,
       CAST(o.period + to_months(CAST(h AS INT)) AS DATE) AS target,
       CAST(month(o.period + to_months(CAST(h AS INT))) AS INT) AS target_month,
       CAST(o.t + h AS BIGINT) AS t, o.y AS y0,
       (SELECT y FROM c x WHERE x.category = o.category AND x.i = o.i - 1) AS y1,
       (SELECT y FROM c x WHERE x.category = o.category AND x.i = o.i - 2) AS y2,
       (SELECT y FROM c x WHERE x.category = o.category AND x.i = o.i + h - 12) AS y_season,
       (SELECT avg(y) FROM c x WHERE x.category = o.category AND x.i BETWEEN o.i - 2 AND o.i) AS mean3,
       (SELECT avg(y) FROM c x WHERE x.category = o.category AND x.i BETWEEN o.i - 11 AND o.i) AS mean12,
       (SELECT y FROM c x WHERE x.category = o.category AND x.i = o.i + h) AS label
FROM c o, hs WHERE o.i >= 12
