, span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM sales),
months AS (
    SELECT CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE),
                                       INTERVAL 1 MONTH)) AS DATE) AS period FROM span
),
series AS (
    SELECT m.period, CAST(coalesce(sum(s.revenue), 0) AS DOUBLE) AS y
    FROM months m CROSS JOIN span LEFT JOIN sales s ON CAST(date_trunc('month', s.order_date) AS DATE) = m.period
    WHERE m.period >= span.lo AND CAST(m.period + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) <= span.hi
    GROUP BY m.period
),
idx AS (SELECT row_number() OVER (ORDER BY period) AS i, y - avg(y) OVER () AS d, count(*) OVER () AS n FROM series),
den AS (SELECT sum(d * d) AS den FROM idx),
lags AS (SELECT unnest(range(1, 25)) AS k)
SELECT CAST(k AS INT) AS lag_months,
       CASE WHEN den > 0 THEN sum(a.d * b.d) / den END AS acf
FROM lags JOIN idx a ON true JOIN idx b ON b.i = a.i + k CROSS JOIN den
WHERE k < a.n
GROUP BY k, den
