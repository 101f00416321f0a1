, win AS (
    SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d, festival, festival_id
    FROM festival_calendar
),
day_window AS (SELECT d, arg_min(festival, festival_id) AS sale_window FROM win GROUP BY d)
SELECT c.txn_id, c.order_id, c.order_date, c.order_year, c.customer_id, c.product_id, c.category,
       p.subcategory, upper(trim(p.brand)) AS brand, c.quantity, c.revenue, c.payment_method, c.state,
       nullif(trim(cu.city_tier), '') AS city_tier, nullif(trim(cu.age_group), '') AS age_group,
       c.is_member, w.sale_window, c.cancelled, c.returned
FROM clean c LEFT JOIN customers cu ON cu.customer_id = c.customer_id
LEFT JOIN products p ON p.product_id = c.product_id
LEFT JOIN day_window w ON w.d = c.order_date
