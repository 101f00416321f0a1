SELECT txn_id, order_id, line_no, order_date, customer_id, product_id, product_name, category, brand,
       quantity, unit_price, discount_pct, delivery_fee, final_amount, payment_method, customer_city,
       customer_state, is_member, festival, delivery_days, order_status, customer_rating, source_file,
       ingested_at
FROM current_rows
