SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT order_id) AS orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value,
       CAST(date_diff('day', min(order_date), max(order_date)) AS INT) AS tenure_days,
       count(*) FILTER (WHERE returned) AS returned_lines
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
