, last_load AS (SELECT max(ingested_at) AS t FROM order_lines),
months AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(revenue) AS final_revenue FROM sales GROUP BY 1
),
cuts AS (
    SELECT c FROM last_load,
        unnest(generate_series((SELECT min(order_month) FROM months) + INTERVAL 1 MONTH, t, INTERVAL 1 MONTH)) AS u(c)
),
known AS (
    SELECT c, t.*
    FROM cuts JOIN typed t ON t.ingested_at < c
    QUALIFY row_number() OVER (PARTITION BY c, txn_id ORDER BY ingested_at DESC) = 1
),
figures AS (
    SELECT c, CAST(date_trunc('month', order_date_parsed) AS DATE) AS order_month, count(*) AS lines,
           sum(CAST(round(price * CAST(quantity AS DECIMAL(10,0)) * CAST(100 - coalesce(discount_pct, 0) AS DECIMAL(7,4))
                          * 0.01, 2) AS DECIMAL(18,2))) AS revenue
    FROM known
    WHERE order_date_parsed IS NOT NULL AND price > 0 AND quantity >= 1 AND coalesce(discount_pct BETWEEN 0 AND 100, TRUE)
      AND status_std IS DISTINCT FROM 'Cancelled'
    GROUP BY 1, 2
),
aged AS (
    SELECT m.order_month, CAST(date_diff('month', m.order_month, cuts.c) - 1 AS INT) AS age, coalesce(f.lines, 0) AS lines,
           coalesce(f.revenue, 0) AS revenue, m.final_revenue
    FROM months m JOIN cuts ON cuts.c > m.order_month
    LEFT JOIN figures f ON f.c = cuts.c AND f.order_month = m.order_month
)
SELECT order_month, age, lines, revenue, revenue - lag(revenue) OVER (PARTITION BY order_month ORDER BY age) AS change,
       final_revenue, CASE WHEN final_revenue <> 0 THEN CAST(revenue AS DOUBLE) / CAST(final_revenue AS DOUBLE) END AS known_share
FROM aged
