, per AS (
    SELECT order_year, state, sum(revenue) AS rev, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers
    FROM sales GROUP BY order_year, state
)
SELECT order_year, state, CAST(rev AS DECIMAL(18,2)) AS revenue, orders, customers,
       CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY order_year) AS DOUBLE) AS share,
       CAST(row_number() OVER (PARTITION BY order_year ORDER BY rev DESC, state ASC NULLS LAST) AS INT) AS state_rank
FROM per
