, window_days AS (
    SELECT DISTINCT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d
    FROM festival_calendar
),
tagged AS (
    SELECT s.*, s.order_date IN (SELECT d FROM window_days) AS inside FROM sales s WHERE category IS NOT NULL
),
per AS (
    SELECT order_year, category,
           CAST(coalesce(sum(revenue) FILTER (WHERE inside), 0) AS DOUBLE) AS window_revenue,
           CAST(coalesce(sum(revenue) FILTER (WHERE NOT inside), 0) AS DOUBLE) AS other_revenue
    FROM tagged GROUP BY order_year, category
),
tot AS (SELECT order_year, sum(window_revenue) AS wt, sum(other_revenue) AS ot FROM per GROUP BY order_year)
SELECT p.order_year, p.category, window_revenue, other_revenue,
       CASE WHEN wt <> 0 THEN window_revenue / wt END AS window_share,
       CASE WHEN ot <> 0 THEN other_revenue / ot END AS other_share,
       (CASE WHEN wt <> 0 THEN window_revenue / wt END - CASE WHEN ot <> 0 THEN other_revenue / ot END) * 100 AS shift_pp
FROM per p JOIN tot USING (order_year)
