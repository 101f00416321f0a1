, f AS (
    SELECT product_id, count(*) AS n, quantile_cont(CAST(unit_price AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(unit_price AS DOUBLE), 0.75) AS q3
    FROM clean GROUP BY product_id
),
fences AS (
    SELECT product_id, CASE WHEN n >= 4 THEN q1 - 1.5 * (q3 - q1) END AS lower,
           CASE WHEN n >= 4 THEN q3 + 1.5 * (q3 - q1) END AS upper
    FROM f
)
SELECT c.txn_id, c.product_id, CAST(c.unit_price AS DOUBLE) AS unit_price, lower, upper,
       coalesce(CAST(c.unit_price AS DOUBLE) < lower OR CAST(c.unit_price AS DOUBLE) > upper, FALSE) AS outlier,
       CASE WHEN lower IS NULL THEN CAST(c.unit_price AS DOUBLE)
            ELSE least(greatest(CAST(c.unit_price AS DOUBLE), lower), upper) END AS capped_price
FROM clean c LEFT JOIN fences USING (product_id)
