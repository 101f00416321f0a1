--standalone: refund outcomes by month requested, from the current state of each refund.
WITH r AS (
    SELECT *, list_position(['REQUESTED', 'APPROVED', 'REJECTED', 'REFUNDED'], status) AS rk FROM refund_requests
),
cur AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC, rk DESC) = 1)
SELECT CAST(date_trunc('month', requested_at) AS DATE) AS request_month, count(*) AS refunds,
       count(*) FILTER (WHERE status = 'REFUNDED') AS refunded,
       count(*) FILTER (WHERE status = 'REJECTED') AS rejected,
       count(*) FILTER (WHERE status IN ('REQUESTED', 'APPROVED')) AS still_open,
       avg(epoch_us(updated_at) - epoch_us(requested_at)) FILTER (WHERE status = 'REFUNDED') / 86400000000.0 AS avg_days_to_refund,
       coalesce(sum(refund_amount) FILTER (WHERE status = 'REFUNDED'), 0) AS refunded_amount
FROM cur GROUP BY 1
