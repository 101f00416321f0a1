SELECT CAST(3 - (CASE WHEN grouping(order_year) = 0 THEN 1 ELSE 0 END
                 + CASE WHEN grouping(state) = 0 THEN 1 ELSE 0 END
                 + CASE WHEN grouping(category) = 0 THEN 1 ELSE 0 END) AS INT) AS rollup_level,
       order_year, state, category, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM sales GROUP BY ROLLUP (order_year, state, category)
