, flagged AS (
    SELECT c.source_file,
        bad_date, bad_price, bad_quantity, bad_discount,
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
),
long AS (
    UNPIVOT flagged ON bad_date, bad_price, bad_quantity, bad_discount, amount_mismatch,
        unknown_product, unknown_customer, bad_delivery_days, bad_rating
    INTO NAME rule VALUE hit
)
SELECT source_file, rule, count(*) AS lines, count(*) FILTER (WHERE hit) AS failed,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM long GROUP BY source_file, rule
