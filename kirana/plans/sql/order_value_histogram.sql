, orders_v AS (SELECT order_id, CAST(sum(revenue) AS DOUBLE) AS v FROM sales GROUP BY order_id),
rng AS (SELECT min(v) AS lo, max(v) AS hi FROM orders_v),
binned AS (
    SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 20)) AS INT) + 1, 20) END AS bin
    FROM orders_v, rng
),
bins AS (
    SELECT CAST(b AS INT) AS bin FROM rng, range(1, 21) AS r(b) WHERE hi > lo
    UNION ALL SELECT 1 FROM rng WHERE hi = lo
)
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 20) AS bin_lo, lo + bins.bin * ((hi - lo) / 20) AS bin_hi,
       CAST(count(binned.bin) AS BIGINT) AS orders
FROM bins CROSS JOIN rng LEFT JOIN binned ON binned.bin = bins.bin
GROUP BY bins.bin, lo, hi
