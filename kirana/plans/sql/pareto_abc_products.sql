, per AS (SELECT product_id, sum(revenue) AS rev FROM sales GROUP BY product_id),
ranked AS (
    SELECT product_id, rev,
           sum(rev) OVER (ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(rev) OVER () AS total
    FROM per
)
SELECT product_id, CAST(rev AS DECIMAL(18,2)) AS revenue, CAST(rev AS DOUBLE) / CAST(total AS DOUBLE) AS share,
       CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share,
       CASE WHEN CAST(cum - rev AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(cum - rev AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc
FROM ranked
