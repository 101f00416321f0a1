, span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM sales),
complete AS (
    SELECT CAST(m AS DATE) AS month
    FROM span, unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS u(m)
    WHERE m >= lo AND last_day(m) <= hi
),
sold AS (SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(quantity) AS y FROM sales GROUP BY 1, 2),
firsts AS (SELECT product_id, min(month) AS first_month FROM sold JOIN complete USING (month) GROUP BY 1),
series AS (
    SELECT f.product_id, f.first_month, list(CAST(coalesce(s.y, 0) AS DOUBLE) ORDER BY c.month) AS ys
    FROM firsts f JOIN complete c ON c.month >= f.first_month
    LEFT JOIN sold s ON s.product_id = f.product_id AND s.month = c.month
    GROUP BY 1, 2
),
levels AS (
    SELECT *, list_filter(ys, lambda y: y > 0) AS sales_ys,
           list_transform(ys, lambda y: CASE WHEN y > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS hits
    FROM series
),
smoothed AS (
    SELECT *, list_reduce(sales_ys, lambda a, y: a + 0.1::DOUBLE * (y - a)) AS size,
           list_reduce(hits, lambda a, y: a + 0.1::DOUBLE * (y - a)) AS chance
    FROM levels
)
SELECT product_id, first_month, len(ys) AS months, len(sales_ys) AS sale_months, size, chance, size * chance AS monthly_units
FROM smoothed
