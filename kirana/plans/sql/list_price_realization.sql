, v AS (
    SELECT product_id, effective_from AS valid_from, max(mrp) AS mrp
    FROM price_changes WHERE mrp IS NOT NULL GROUP BY 1, 2
),
matched AS (
    SELECT s.txn_id, s.category, s.order_year, s.unit_price, s.discount_pct,
           (SELECT arg_max(v.mrp, v.valid_from) FROM v
            WHERE v.product_id = s.product_id AND v.valid_from < CAST(s.order_date + 1 AS TIMESTAMP)) AS list_price
    FROM sales s
)
SELECT category, order_year, count(*) AS lines,
       count(*) FILTER (WHERE list_price > 0) AS matched,
       avg(CAST(unit_price AS DOUBLE) * (1 - coalesce(discount_pct, 0) / 100) / list_price) FILTER (WHERE list_price > 0) AS realization,
       count(*) FILTER (WHERE list_price > 0 AND CAST(unit_price AS DOUBLE) > list_price) AS above_list
FROM matched GROUP BY category, order_year
