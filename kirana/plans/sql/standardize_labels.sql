SELECT 'category' AS column_name, category AS raw, any_value(category_std) AS label, count(*) AS row_count
FROM typed GROUP BY category
UNION ALL
SELECT 'payment_method', payment_method, any_value(payment_std), count(*) FROM typed GROUP BY payment_method
UNION ALL
SELECT 'order_status', order_status, any_value(status_std), count(*) FROM typed GROUP BY order_status
UNION ALL
SELECT 'customer_state', customer_state, any_value(state_std), count(*) FROM typed GROUP BY customer_state
UNION ALL
SELECT 'is_member', is_member,
       any_value(CASE WHEN member_std IS NOT NULL THEN CAST(member_std AS VARCHAR) ELSE member_txt_raw END),
       count(*)
FROM (SELECT *, nullif(trim(regexp_replace(is_member, '\s+', ' ', 'g')), '') AS member_txt_raw FROM typed)
GROUP BY is_member
