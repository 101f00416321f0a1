, span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM sales),
months AS (
    SELECT CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE),
                                       INTERVAL 1 MONTH)) AS DATE) AS period FROM span
),
monthly AS (
    SELECT m.period, CAST(coalesce(sum(s.revenue), 0) AS DOUBLE) AS revenue
    FROM months m LEFT JOIN sales s ON CAST(date_trunc('month', s.order_date) AS DATE) = m.period
    GROUP BY m.period
)
SELECT period, CAST(year(period) - CASE WHEN month(period) < 4 THEN 1 ELSE 0 END AS INT) AS fiscal_year, revenue,
       sum(revenue) OVER (PARTITION BY year(period) - CASE WHEN month(period) < 4 THEN 1 ELSE 0 END
                          ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
FROM monthly
