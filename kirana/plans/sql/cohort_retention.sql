, known AS (SELECT *, CAST(date_trunc('quarter', order_date) AS DATE) AS q FROM sales WHERE customer_id IS NOT NULL),
activity AS (SELECT customer_id, q, sum(revenue) AS rev FROM known GROUP BY 1, 2),
cohorts AS (SELECT customer_id, min(q) AS cohort FROM activity GROUP BY customer_id),
last_q AS (SELECT max(q) AS last_q FROM known),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
per AS (
    SELECT c.cohort, CAST(date_diff('month', c.cohort, a.q) // 3 AS INT) AS age, count(*) AS active,
           CAST(sum(a.rev) AS DOUBLE) AS revenue
    FROM activity a JOIN cohorts c USING (customer_id) GROUP BY 1, 2
),
grid AS (
    SELECT s.cohort, s.cohort_size, CAST(unnest(range(0, date_diff('month', s.cohort, l.last_q) // 3 + 1)) AS INT) AS age
    FROM sizes s, last_q l
)
SELECT g.cohort, g.age, g.cohort_size, CAST(coalesce(p.active, 0) AS BIGINT) AS active,
       coalesce(p.active, 0) / g.cohort_size AS retention, coalesce(p.revenue, 0.0) AS revenue
FROM grid g LEFT JOIN per p ON p.cohort = g.cohort AND p.age = g.age
