, span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM sales),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS order_date FROM span),
daily AS (
    SELECT d.order_date, CAST(coalesce(sum(s.revenue), 0) AS DOUBLE) AS revenue
    FROM days d LEFT JOIN sales s ON s.order_date = d.order_date GROUP BY d.order_date
)
SELECT order_date, revenue,
       CASE WHEN count(*) OVER w = 28 THEN sum(revenue) OVER w END AS sum_28,
       CASE WHEN count(*) OVER w = 28 THEN avg(revenue) OVER w END AS mean_28,
       CASE WHEN count(*) OVER w = 28 THEN stddev_samp(revenue) OVER w END AS sd_28
FROM daily WINDOW w AS (ORDER BY order_date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
