, bought AS (SELECT DISTINCT order_date AS day, customer_id FROM sales WHERE customer_id IS NOT NULL),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM bought),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS order_date, lo FROM span WHERE lo IS NOT NULL)
SELECT order_date,
       CASE WHEN order_date >= lo THEN count(DISTINCT CASE WHEN day = order_date THEN customer_id END) END AS active_1,
       CASE WHEN order_date - 6 >= lo THEN count(DISTINCT CASE WHEN day > order_date - 7 THEN customer_id END) END AS active_7,
       CASE WHEN order_date - 29 >= lo THEN count(DISTINCT CASE WHEN day > order_date - 30 THEN customer_id END) END AS active_30,
       CASE WHEN order_date - 364 >= lo THEN count(DISTINCT customer_id) END AS active_365
FROM days LEFT JOIN bought ON day BETWEEN order_date - 364 AND order_date
GROUP BY order_date, lo
