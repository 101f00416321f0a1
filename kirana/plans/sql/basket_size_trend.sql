, per_order AS (
    SELECT order_id, min(order_date) AS d, count(*) AS n_lines, sum(quantity) AS units,
           CAST(sum(revenue) AS DOUBLE) AS rev, count(DISTINCT category) AS cats
    FROM sales GROUP BY order_id
)
SELECT CAST(date_trunc('month', d) AS DATE) AS period, count(*) AS orders, avg(n_lines) AS lines_per_order,
       avg(units) AS units_per_order, avg(rev) AS avg_order_value,
       count(*) FILTER (WHERE cats > 1) / count(*) AS multi_category_share
FROM per_order GROUP BY 1
