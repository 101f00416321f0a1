SELECT order_date AS raw, any_value(order_date_parsed) AS parsed, any_value(date_pattern) AS pattern,
       count(*) AS row_count
FROM typed
GROUP BY order_date
