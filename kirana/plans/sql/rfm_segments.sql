, known AS (SELECT * FROM sales WHERE customer_id IS NOT NULL),
as_of_day AS (SELECT max(order_date) + 1 AS as_of FROM known),
m AS (
    SELECT customer_id, CAST(date_diff('day', max(order_date), any_value(as_of)) AS INT) AS recency_days,
           count(DISTINCT order_id) AS frequency, CAST(sum(revenue) AS DOUBLE) AS monetary
    FROM known, as_of_day GROUP BY customer_id
),
cuts AS (
    SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS rc,
           quantile_cont(CAST(frequency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS fc,
           quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mc
    FROM m
),
scored AS (
    SELECT customer_id, recency_days, frequency, monetary,
           CAST(6 - (1 + len(list_filter(rc, lambda c: c < recency_days))) AS INT) AS r_score,
           CAST(1 + len(list_filter(fc, lambda c: c < frequency)) AS INT) AS f_score,
           CAST(1 + len(list_filter(mc, lambda c: c < monetary)) AS INT) AS m_score
    FROM m, cuts
)
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'champion'
               WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
               WHEN r_score <= 2 AND f_score <= 2 THEN 'lapsed' ELSE 'regular' END AS segment
FROM scored
