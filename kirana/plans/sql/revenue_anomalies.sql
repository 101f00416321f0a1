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
trended AS (
    SELECT period, y, month(period) AS moy,
           CASE WHEN count(*) OVER (ORDER BY period ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13 THEN
               (lag(y, 6) OVER (ORDER BY period) + lead(y, 6) OVER (ORDER BY period)) / 24
               + sum(y) OVER (ORDER BY period ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) / 12 END AS trend
    FROM series
    WHERE (SELECT count(*) FROM series) >= 24
),
raw_idx AS (SELECT moy, avg(y - trend) AS raw FROM trended WHERE trend IS NOT NULL GROUP BY moy),
idx AS (SELECT moy, raw - (SELECT avg(raw) FROM raw_idx) AS season FROM raw_idx),
resid AS (
    SELECT t.period, t.y - t.trend - i.season AS residual
    FROM trended t LEFT JOIN idx i USING (moy) WHERE t.trend IS NOT NULL
),
med AS (SELECT median(residual) AS med FROM resid),
mad AS (SELECT median(abs(residual - med)) AS mad FROM resid, med),
scored AS (
    SELECT period, residual, CASE WHEN mad >= 1e-9 THEN 0.6745 * (residual - med) / mad END AS score
    FROM resid, med, mad
)
SELECT period, residual, score, coalesce(abs(score) > 3.5, FALSE) AS anomaly FROM scored
