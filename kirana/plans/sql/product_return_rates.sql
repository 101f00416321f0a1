, r AS (
    SELECT *, list_position(['REQUESTED', 'APPROVED', 'REJECTED', 'REFUNDED'], status) AS rk FROM refund_requests
),
cur AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC, rk DESC) = 1),
per_line AS (
    SELECT order_id, line_no, count(*) AS refunds,
           sum(CASE WHEN status = 'REFUNDED' THEN coalesce(refund_amount, 0) END) AS amount
    FROM cur GROUP BY 1, 2
)
SELECT s.product_id, s.order_year, count(*) AS lines, count(*) FILTER (WHERE s.returned) AS returned_lines,
       count(*) FILTER (WHERE s.returned) / count(*) AS return_rate,
       CAST(coalesce(sum(p.refunds), 0) AS BIGINT) AS refunds, coalesce(sum(p.amount), 0.0) AS refunded_amount
FROM sales s LEFT JOIN per_line p ON p.order_id = s.order_id AND p.line_no = s.line_no
GROUP BY 1, 2
