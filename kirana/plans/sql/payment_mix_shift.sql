, orders_pm AS (
    SELECT order_id, arg_min_null(payment_method, line_no) AS payment_method, arg_min_null(order_year, line_no) AS order_year
    FROM sales GROUP BY order_id
),
counts AS (SELECT order_year, payment_method, count(*) AS n FROM orders_pm GROUP BY 1, 2),
years AS (SELECT DISTINCT order_year FROM counts),
methods AS (SELECT DISTINCT payment_method FROM counts),
totals AS (SELECT order_year, sum(n) AS tot FROM counts GROUP BY order_year),
grid AS (
    SELECT y.order_year, m.payment_method, coalesce(c.n, 0) AS orders, coalesce(c.n, 0) / t.tot AS share
    FROM years y CROSS JOIN methods m JOIN totals t ON t.order_year = y.order_year
    LEFT JOIN counts c ON c.order_year = y.order_year AND c.payment_method IS NOT DISTINCT FROM m.payment_method
)
SELECT g.order_year, g.payment_method, CAST(g.orders AS BIGINT) AS orders, g.share,
       (g.share - p.share) * 100 AS change_pp
FROM grid g LEFT JOIN grid p ON p.order_year = g.order_year - 1
    AND p.payment_method IS NOT DISTINCT FROM g.payment_method
