, orders_c AS (
    SELECT customer_id, order_id, min(order_date) AS d FROM sales WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
firsts AS (SELECT customer_id, min(d) AS first_d FROM orders_c GROUP BY customer_id),
rep AS (
    SELECT f.customer_id, f.first_d, min(o.d) FILTER (WHERE o.d > f.first_d) AS repeat_d
    FROM firsts f JOIN orders_c o USING (customer_id) GROUP BY f.customer_id, f.first_d
)
SELECT CAST(year(first_d) AS INT) AS first_year, count(*) AS new_customers, count(repeat_d) AS repeaters,
       count(repeat_d) / count(*) AS repeat_rate,
       count(*) FILTER (WHERE date_diff('day', first_d, repeat_d) <= 365) AS within_365,
       count(*) FILTER (WHERE date_diff('day', first_d, repeat_d) <= 365) / count(*) AS within_365_rate
FROM rep GROUP BY 1
