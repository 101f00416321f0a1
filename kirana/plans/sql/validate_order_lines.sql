, flagged AS (
    SELECT c.*,
        coalesce(final_amount IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
                 AND abs(CAST(final_amount AS DECIMAL(20,2))
                         - (line_revenue + CAST(delivery_fee AS DECIMAL(18,2)))) > 1, FALSE) AS amount_mismatch,
        c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS unknown_product,
        c.customer_id IS NOT NULL
            AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
            AS unknown_customer,
        coalesce(delivery_days < 0 OR delivery_days > 60, FALSE) AS bad_delivery_days,
        coalesce(customer_rating < 1 OR customer_rating > 5, FALSE) AS bad_rating
    FROM checked c
)
SELECT txn_id,
    list_filter([CASE WHEN bad_date THEN 'bad_date' END, CASE WHEN bad_price THEN 'bad_price' END,
                 CASE WHEN bad_quantity THEN 'bad_quantity' END, CASE WHEN bad_discount THEN 'bad_discount' END,
                 CASE WHEN amount_mismatch THEN 'amount_mismatch' END,
                 CASE WHEN unknown_product THEN 'unknown_product' END,
                 CASE WHEN unknown_customer THEN 'unknown_customer' END,
                 CASE WHEN bad_delivery_days THEN 'bad_delivery_days' END,
                 CASE WHEN bad_rating THEN 'bad_rating' END], lambda x: x IS NOT NULL) AS failed,
    bad_date OR bad_price OR bad_quantity OR bad_discount AS blocking
FROM flagged
