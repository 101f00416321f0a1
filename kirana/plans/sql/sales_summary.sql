SELECT category, order_year, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value,
       count(*) FILTER (WHERE returned) / count(*) AS return_rate
FROM sales GROUP BY category, order_year
