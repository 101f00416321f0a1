, r AS (
    SELECT *, list_position(['REQUESTED', 'APPROVED', 'REJECTED', 'REFUNDED'], status) AS rk FROM refund_requests
),
cur AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC, rk DESC) = 1),
per_line AS (
    SELECT order_id, line_no, count(*) AS refunds, count(*) FILTER (WHERE status = 'REFUNDED') AS paid,
           CAST(round(coalesce(sum(refund_amount) FILTER (WHERE status = 'REFUNDED'), 0), 2) AS DECIMAL(18,2)) AS paid_back
    FROM cur GROUP BY 1, 2
)
SELECT coalesce(c.order_id, p.order_id) AS order_id, coalesce(c.line_no, p.line_no) AS line_no, c.revenue AS line_revenue,
       coalesce(p.refunds, 0) AS refunds, coalesce(p.paid_back, 0) AS paid_back,
       CASE WHEN c.txn_id IS NULL THEN 'unknown_line' WHEN p.refunds IS NULL THEN 'no_refund'
            WHEN p.paid > 0 AND NOT c.returned THEN 'not_returned'
            WHEN p.paid_back > c.revenue + 1 THEN 'overpaid'
            WHEN p.paid > 0 AND p.paid_back < c.revenue - 1 THEN 'underpaid' ELSE 'ok' END AS finding
FROM clean c FULL JOIN per_line p ON p.order_id = c.order_id AND p.line_no = c.line_no
WHERE c.returned OR p.refunds IS NOT NULL
