, tagged AS (
    SELECT *, CASE WHEN order_date BETWEEN DATE '2025-10-01' AND DATE '2025-11-15' THEN 'current'
                   WHEN order_date BETWEEN DATE '2024-10-01' AND DATE '2024-11-15' THEN 'prior' END AS period
    FROM sales WHERE category IN ('Electronics', 'Fashion')
),
periods AS (SELECT * FROM (VALUES ('current'), ('prior')) AS p(period)),
per AS (
    SELECT period, sum(revenue) AS rev, sum(quantity) AS units, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers, count(*) AS lines,
           count(*) FILTER (WHERE returned) AS returned_lines
    FROM tagged WHERE period IS NOT NULL GROUP BY period
)
SELECT p.period, CAST(coalesce(rev, 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(units, 0) AS BIGINT) AS units,
       coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers,
       CASE WHEN orders > 0 THEN CAST(rev AS DOUBLE) / orders END AS avg_order_value,
       CASE WHEN lines > 0 THEN returned_lines / lines END AS return_rate
FROM periods p LEFT JOIN per USING (period)
