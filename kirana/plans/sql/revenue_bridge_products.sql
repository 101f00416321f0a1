, per AS (
    SELECT product_id,
           sum(revenue) FILTER (WHERE order_year = 2024) AS ra, sum(revenue) FILTER (WHERE order_year = 2025) AS rb,
           sum(quantity) FILTER (WHERE order_year = 2024) AS qa, sum(quantity) FILTER (WHERE order_year = 2025) AS qb
    FROM sales WHERE quantity > 0 AND order_year IN (2024, 2025) GROUP BY product_id
)
SELECT product_id, CAST(coalesce(ra, 0) AS DOUBLE) AS revenue_a, CAST(coalesce(rb, 0) AS DOUBLE) AS revenue_b,
       CASE WHEN qa IS NOT NULL AND qb IS NOT NULL THEN (qb - qa) * (CAST(ra AS DOUBLE) / qa) ELSE 0 END AS volume_effect,
       CASE WHEN qa IS NOT NULL AND qb IS NOT NULL THEN (CAST(rb AS DOUBLE) / qb - CAST(ra AS DOUBLE) / qa) * qb ELSE 0 END AS price_effect,
       CASE WHEN qa IS NULL THEN CAST(rb AS DOUBLE) ELSE 0 END AS new_effect,
       CASE WHEN qb IS NULL THEN -CAST(ra AS DOUBLE) ELSE 0 END AS lost_effect,
       CAST(coalesce(rb, 0) AS DOUBLE) - CAST(coalesce(ra, 0) AS DOUBLE) AS revenue_change
FROM per
