, per AS (
    SELECT order_year, product_id, sum(revenue) AS rev, sum(quantity) AS units FROM sales
    GROUP BY order_year, product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_year ORDER BY rev DESC, product_id) AS sales_rank,
           sum(rev) OVER (PARTITION BY order_year) AS year_rev
    FROM per
)
SELECT order_year, CAST(sales_rank AS INT) AS sales_rank, product_id, CAST(rev AS DECIMAL(18,2)) AS revenue,
       CAST(units AS BIGINT) AS units, CAST(rev AS DOUBLE) / CAST(year_rev AS DOUBLE) AS share
FROM ranked WHERE sales_rank <= 10
