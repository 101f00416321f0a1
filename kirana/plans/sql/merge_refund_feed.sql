--standalone: the current state of every refund from its change feed.
WITH r AS (
    SELECT *, list_position(['REQUESTED', 'APPROVED', 'REJECTED', 'REFUNDED'], status) AS rk,
           nullif(trim(reason), '') AS reason_t
    FROM refund_requests
),
cur AS (
    SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at DESC, rk DESC) = 1
),
first_reason AS (
    SELECT refund_id, reason_t FROM r WHERE reason_t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY updated_at, rk, reason_t) = 1
),
versions AS (SELECT refund_id, count(DISTINCT (status, updated_at)) AS versions FROM r GROUP BY refund_id)
SELECT c.refund_id, c.order_id, c.line_no, c.status, f.reason_t AS reason, c.refund_amount, c.requested_at,
       c.updated_at, v.versions
FROM cur c LEFT JOIN first_reason f USING (refund_id) JOIN versions v USING (refund_id)
