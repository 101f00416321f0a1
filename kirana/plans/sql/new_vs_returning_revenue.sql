, firsts AS (
    SELECT customer_id, arg_min(order_id, (order_date, order_id)) AS first_order,
           CAST(date_trunc('month', min(order_date)) AS DATE) AS first_month
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
),
lines AS (
    SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS period, s.revenue,
           CASE WHEN s.customer_id IS NULL THEN 'guest' WHEN s.order_id = f.first_order THEN 'new'
                ELSE 'returning' END AS kind
    FROM sales s LEFT JOIN firsts f USING (customer_id)
),
newc AS (SELECT first_month AS period, count(*) AS n FROM firsts GROUP BY 1)
SELECT l.period,
       CAST(coalesce(sum(revenue) FILTER (WHERE kind = 'new'), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE kind = 'returning'), 0) AS DOUBLE) AS returning_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE kind = 'guest'), 0) AS DOUBLE) AS guest_revenue,
       CAST(coalesce(any_value(newc.n), 0) AS BIGINT) AS new_customers
FROM lines l LEFT JOIN newc USING (period) GROUP BY l.period
