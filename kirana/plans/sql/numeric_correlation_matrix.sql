, m AS (
    SELECT CAST(unit_price AS DOUBLE) AS unit_price, CAST(quantity AS DOUBLE) AS quantity,
           discount_pct, CAST(revenue AS DOUBLE) AS revenue, CAST(delivery_days AS DOUBLE) AS delivery_days,
           customer_rating
    FROM sales
),
pairs AS (
    SELECT 'unit_price' AS a, 'quantity' AS b, unit_price AS x, quantity AS y FROM m
    UNION ALL SELECT 'unit_price', 'discount_pct', unit_price, discount_pct FROM m
    UNION ALL SELECT 'unit_price', 'revenue', unit_price, revenue FROM m
    UNION ALL SELECT 'unit_price', 'delivery_days', unit_price, delivery_days FROM m
    UNION ALL SELECT 'unit_price', 'customer_rating', unit_price, customer_rating FROM m
    UNION ALL SELECT 'quantity', 'discount_pct', quantity, discount_pct FROM m
    UNION ALL SELECT 'quantity', 'revenue', quantity, revenue FROM m
    UNION ALL SELECT 'quantity', 'delivery_days', quantity, delivery_days FROM m
    UNION ALL SELECT 'quantity', 'customer_rating', quantity, customer_rating FROM m
    UNION ALL SELECT 'discount_pct', 'revenue', discount_pct, revenue FROM m
    UNION ALL SELECT 'discount_pct', 'delivery_days', discount_pct, delivery_days FROM m
    UNION ALL SELECT 'discount_pct', 'customer_rating', discount_pct, customer_rating FROM m
    UNION ALL SELECT 'revenue', 'delivery_days', revenue, delivery_days FROM m
    UNION ALL SELECT 'revenue', 'customer_rating', revenue, customer_rating FROM m
    UNION ALL SELECT 'delivery_days', 'customer_rating', delivery_days, customer_rating FROM m
),
both_present AS (SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT a AS col_a, b AS col_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM both_present GROUP BY a, b
