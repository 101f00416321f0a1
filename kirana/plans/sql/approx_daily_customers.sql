SELECT order_date, count(DISTINCT customer_id) AS customers, count(*) AS lines
FROM sales WHERE customer_id IS NOT NULL GROUP BY order_date
