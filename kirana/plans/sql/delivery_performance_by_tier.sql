SELECT nullif(trim(c.city_tier), '') AS city_tier, s.order_year, count(*) AS lines,
       avg(s.delivery_days) AS avg_days,
       count(*) FILTER (WHERE s.delivery_days <= 3) / count(*) AS within_3,
       count(*) FILTER (WHERE s.delivery_days > 7) AS slow
FROM sales s LEFT JOIN customers c ON s.customer_id = c.customer_id
WHERE s.delivery_days IS NOT NULL
GROUP BY 1, 2
