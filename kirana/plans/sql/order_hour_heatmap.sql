, timed AS (
    SELECT * FROM checked
    WHERE date_pattern = 'yyyy-MM-dd HH:mm:ss'
      AND NOT (bad_date OR bad_price OR bad_quantity OR bad_discount)
      AND NOT coalesce(status_std = 'Cancelled', FALSE)
),
orders_t AS (SELECT order_id, arg_min(order_ts, line_no) AS ts, sum(line_revenue) AS rev FROM timed GROUP BY order_id),
cells AS (
    SELECT isodow(ts) AS iso_weekday, hour(ts) AS hour_of_day, count(*) AS orders, CAST(sum(rev) AS DOUBLE) AS revenue
    FROM orders_t GROUP BY 1, 2
),
grid AS (SELECT d, h FROM range(1, 8) AS a(d), range(0, 24) AS b(h))
SELECT CAST(d AS INT) AS iso_weekday, CAST(h AS INT) AS hour_of_day, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       coalesce(revenue, 0.0) AS revenue
FROM grid LEFT JOIN cells ON cells.iso_weekday = grid.d AND cells.hour_of_day = grid.h
