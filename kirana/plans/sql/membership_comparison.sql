SELECT order_year, is_member, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(revenue) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) / count(DISTINCT customer_id) AS orders_per_customer,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value,
       avg(delivery_days) AS avg_delivery_days
FROM sales WHERE customer_id IS NOT NULL AND is_member IS NOT NULL
GROUP BY order_year, is_member
