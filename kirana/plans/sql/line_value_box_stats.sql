, q AS (
    SELECT category, count(*) AS lines,
           quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS median,
           quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS q3
    FROM sales GROUP BY category
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.category, f.lines, f.q1, f.median, f.q3,
       min(CAST(s.revenue AS DOUBLE)) FILTER (WHERE CAST(s.revenue AS DOUBLE) BETWEEN lo AND hi) AS whisker_lo,
       max(CAST(s.revenue AS DOUBLE)) FILTER (WHERE CAST(s.revenue AS DOUBLE) BETWEEN lo AND hi) AS whisker_hi,
       count(*) FILTER (WHERE CAST(s.revenue AS DOUBLE) < lo OR CAST(s.revenue AS DOUBLE) > hi) AS outliers
FROM f JOIN sales s ON s.category IS NOT DISTINCT FROM f.category
GROUP BY f.category, f.lines, f.q1, f.median, f.q3
