--standalone: one row per column of the raw extracts, from the raw table only.
WITH t AS (SELECT * FROM order_lines),
n AS (SELECT count(*) AS row_count FROM t),
nums AS (
    SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) AS distinct_count,
           CAST(min(order_id) AS DOUBLE) AS min_value, CAST(max(order_id) AS DOUBLE) AS max_value, (SELECT min(order_id) FROM t) + avg(CAST(order_id - (SELECT min(order_id) FROM t) AS DOUBLE)) AS mean, stddev_samp(CAST(order_id - (SELECT min(order_id) FROM t) AS DOUBLE)) AS stddev FROM t
    UNION ALL SELECT 'line_no', count(*) FILTER (WHERE line_no IS NULL), count(DISTINCT line_no), min(line_no), max(line_no), avg(line_no), stddev_samp(line_no) FROM t
    UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(DISTINCT customer_id), CAST(min(customer_id) AS DOUBLE), CAST(max(customer_id) AS DOUBLE), (SELECT min(customer_id) FROM t) + avg(CAST(customer_id - (SELECT min(customer_id) FROM t) AS DOUBLE)), stddev_samp(CAST(customer_id - (SELECT min(customer_id) FROM t) AS DOUBLE)) FROM t
    UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(DISTINCT product_id), CAST(min(product_id) AS DOUBLE), CAST(max(product_id) AS DOUBLE), (SELECT min(product_id) FROM t) + avg(CAST(product_id - (SELECT min(product_id) FROM t) AS DOUBLE)), stddev_samp(CAST(product_id - (SELECT min(product_id) FROM t) AS DOUBLE)) FROM t
    UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL), count(DISTINCT quantity), min(quantity), max(quantity), avg(quantity), stddev_samp(quantity) FROM t
    UNION ALL SELECT 'discount_pct', count(*) FILTER (WHERE discount_pct IS NULL), count(DISTINCT discount_pct), min(discount_pct), max(discount_pct), avg(discount_pct), stddev_samp(discount_pct) FROM t
    UNION ALL SELECT 'delivery_fee', count(*) FILTER (WHERE delivery_fee IS NULL), count(DISTINCT delivery_fee), min(delivery_fee), max(delivery_fee), avg(delivery_fee), stddev_samp(delivery_fee) FROM t
    UNION ALL SELECT 'final_amount', count(*) FILTER (WHERE final_amount IS NULL), count(DISTINCT final_amount), min(final_amount), max(final_amount), avg(final_amount), stddev_samp(final_amount) FROM t
    UNION ALL SELECT 'delivery_days', count(*) FILTER (WHERE delivery_days IS NULL), count(DISTINCT delivery_days), min(delivery_days), max(delivery_days), avg(delivery_days), stddev_samp(delivery_days) FROM t
    UNION ALL SELECT 'customer_rating', count(*) FILTER (WHERE customer_rating IS NULL), count(DISTINCT customer_rating), min(customer_rating), max(customer_rating), avg(customer_rating), stddev_samp(customer_rating) FROM t
),
strs AS (
    SELECT 'txn_id' AS column_name, count(*) FILTER (WHERE txn_id IS NULL) AS null_count, count(DISTINCT txn_id) AS distinct_count, min(length(txn_id)) AS min_length, max(length(txn_id)) AS max_length FROM t
    UNION ALL SELECT 'order_date', count(*) FILTER (WHERE order_date IS NULL), count(DISTINCT order_date), min(length(order_date)), max(length(order_date)) FROM t
    UNION ALL SELECT 'product_name', count(*) FILTER (WHERE product_name IS NULL), count(DISTINCT product_name), min(length(product_name)), max(length(product_name)) FROM t
    UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL), count(DISTINCT category), min(length(category)), max(length(category)) FROM t
    UNION ALL SELECT 'brand', count(*) FILTER (WHERE brand IS NULL), count(DISTINCT brand), min(length(brand)), max(length(brand)) FROM t
    UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL), count(DISTINCT unit_price), min(length(unit_price)), max(length(unit_price)) FROM t
    UNION ALL SELECT 'payment_method', count(*) FILTER (WHERE payment_method IS NULL), count(DISTINCT payment_method), min(length(payment_method)), max(length(payment_method)) FROM t
    UNION ALL SELECT 'customer_city', count(*) FILTER (WHERE customer_city IS NULL), count(DISTINCT customer_city), min(length(customer_city)), max(length(customer_city)) FROM t
    UNION ALL SELECT 'customer_state', count(*) FILTER (WHERE customer_state IS NULL), count(DISTINCT customer_state), min(length(customer_state)), max(length(customer_state)) FROM t
    UNION ALL SELECT 'is_member', count(*) FILTER (WHERE is_member IS NULL), count(DISTINCT is_member), min(length(is_member)), max(length(is_member)) FROM t
    UNION ALL SELECT 'festival', count(*) FILTER (WHERE festival IS NULL), count(DISTINCT festival), min(length(festival)), max(length(festival)) FROM t
    UNION ALL SELECT 'order_status', count(*) FILTER (WHERE order_status IS NULL), count(DISTINCT order_status), min(length(order_status)), max(length(order_status)) FROM t
    UNION ALL SELECT 'source_file', count(*) FILTER (WHERE source_file IS NULL), count(DISTINCT source_file), min(length(source_file)), max(length(source_file)) FROM t
),
other AS (
    SELECT 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count, count(DISTINCT ingested_at) AS distinct_count FROM t
)
SELECT column_name, n.row_count, null_count, distinct_count, min_value, max_value, mean, stddev,
       CAST(NULL AS INT) AS min_length, CAST(NULL AS INT) AS max_length FROM nums, n
UNION ALL
SELECT column_name, n.row_count, null_count, distinct_count, NULL, NULL, NULL, NULL,
       CAST(min_length AS INT), CAST(max_length AS INT) FROM strs, n
UNION ALL
SELECT column_name, n.row_count, null_count, distinct_count, NULL, NULL, NULL, NULL, NULL, NULL FROM other, n
