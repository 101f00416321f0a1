, src AS (SELECT * FROM sales WHERE category IS NOT NULL),
span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM src),
sums AS (SELECT category, year(order_date) AS yr, CAST(sum(revenue) AS DOUBLE) AS rev FROM src GROUP BY 1, 2),
complete_years AS (
    SELECT s.* FROM sums s, span
    WHERE make_date(CAST(s.yr AS INT), 1, 1) >= span.lo AND make_date(CAST(s.yr AS INT), 12, 31) <= span.hi
),
firsts AS (SELECT category, min(yr) AS first_year FROM sums GROUP BY category),
grid_years AS (
    SELECT f.category, y.yr FROM firsts f, span,
        LATERAL (SELECT unnest(range(f.first_year, year(span.hi) + 1)) AS yr) y
    WHERE make_date(CAST(y.yr AS INT), 1, 1) >= span.lo AND make_date(CAST(y.yr AS INT), 12, 31) <= span.hi
),
per AS (
    SELECT g.category, g.yr, coalesce(s.rev, 0) AS rev FROM grid_years g
    LEFT JOIN sums s ON s.category = g.category AND s.yr = g.yr
),
ends AS (
    SELECT category, CAST(min(yr) AS INT) AS first_year, CAST(max(yr) AS INT) AS last_year,
           arg_min(rev, yr) AS first_revenue, arg_max(rev, yr) AS last_revenue
    FROM per GROUP BY category
)
SELECT category, first_year, last_year, first_revenue, last_revenue,
       CASE WHEN first_revenue > 0 AND last_revenue > 0 AND last_year <> first_year
            THEN pow(last_revenue / first_revenue, 1.0 / (last_year - first_year)) - 1 END AS cagr
FROM ends
