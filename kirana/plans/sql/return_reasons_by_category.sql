, r AS (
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
states AS (SELECT c.*, f.reason_t AS cur_reason FROM cur c LEFT JOIN first_reason f USING (refund_id))
SELECT cl.category,
       coalesce(lower(nullif(trim(regexp_replace(s.cur_reason, '\s+', ' ', 'g')), '')), 'unspecified') AS reason_key,
       count(*) AS refunds, count(*) FILTER (WHERE s.status = 'REFUNDED') AS refunded,
       coalesce(sum(s.refund_amount) FILTER (WHERE s.status = 'REFUNDED'), 0) AS refunded_amount
FROM states s LEFT JOIN clean cl ON cl.order_id = s.order_id AND cl.line_no = s.line_no
GROUP BY 1, 2
