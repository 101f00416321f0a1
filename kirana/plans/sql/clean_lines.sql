-- Reference SQL (DuckDB) for the clean sales lines every report reads.
-- current_rows: latest load per txn_id (raw); typed: parsed and standardised fields of
-- every raw row; checked: typed current rows with rule flags; clean: valid current rows
-- in fact columns; sales: clean lines not cancelled.
WITH current_rows AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
),
texts AS (
    SELECT *,
        trim(order_date) AS d_txt,
        trim(unit_price) AS p_txt,
        nullif(trim(regexp_replace(category, '\s+', ' ', 'g')), '') AS cat_txt,
        nullif(trim(regexp_replace(payment_method, '\s+', ' ', 'g')), '') AS pay_txt,
        nullif(trim(regexp_replace(order_status, '\s+', ' ', 'g')), '') AS status_txt,
        nullif(trim(regexp_replace(customer_state, '\s+', ' ', 'g')), '') AS state_txt,
        lower(nullif(trim(regexp_replace(is_member, '\s+', ' ', 'g')), '')) AS member_txt
    FROM order_lines
),
date_parts AS (
    SELECT *,
        CASE WHEN regexp_matches(d_txt, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{2}):(\d{2}):(\d{2})$') THEN
            try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d',
                CAST(regexp_extract(d_txt, '^(\d{4})-', 1) AS INT),
                CAST(regexp_extract(d_txt, '^\d{4}-(\d{1,2})-', 1) AS INT),
                CAST(regexp_extract(d_txt, '^\d{4}-\d{1,2}-(\d{1,2}) ', 1) AS INT),
                CAST(regexp_extract(d_txt, ' (\d{2}):', 1) AS INT),
                CAST(regexp_extract(d_txt, ':(\d{2}):', 1) AS INT),
                CAST(regexp_extract(d_txt, ':(\d{2})$', 1) AS INT)) AS TIMESTAMP) END AS ts1,
        CASE WHEN regexp_matches(d_txt, '^(\d{4})-(\d{1,2})-(\d{1,2})$') THEN
            try_cast(printf('%04d-%02d-%02d',
                CAST(regexp_extract(d_txt, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 1) AS INT),
                CAST(regexp_extract(d_txt, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 2) AS INT),
                CAST(regexp_extract(d_txt, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 3) AS INT)) AS TIMESTAMP) END AS ts2,
        CASE WHEN regexp_matches(d_txt, '^(\d{1,2})/(\d{1,2})/(\d{4})$') THEN
            try_cast(printf('%04d-%02d-%02d',
                CAST(regexp_extract(d_txt, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) AS INT),
                CAST(regexp_extract(d_txt, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2) AS INT),
                CAST(regexp_extract(d_txt, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1) AS INT)) AS TIMESTAMP) END AS ts3,
        CASE WHEN regexp_matches(d_txt, '^(\d{1,2})-(\d{1,2})-(\d{4})$') THEN
            try_cast(printf('%04d-%02d-%02d',
                CAST(regexp_extract(d_txt, '^(\d{1,2})-(\d{1,2})-(\d{4})$', 3) AS INT),
                CAST(regexp_extract(d_txt, '^(\d{1,2})-(\d{1,2})-(\d{4})$', 2) AS INT),
                CAST(regexp_extract(d_txt, '^(\d{1,2})-(\d{1,2})-(\d{4})$', 1) AS INT)) AS TIMESTAMP) END AS ts4,
        CASE WHEN regexp_matches(d_txt, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$')
              AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                lower(regexp_extract(d_txt, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$', 2))) > 0 THEN
            try_cast(printf('%04d-%02d-%02d',
                CAST(regexp_extract(d_txt, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$', 3) AS INT),
                list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                              lower(regexp_extract(d_txt, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$', 2))),
                CAST(regexp_extract(d_txt, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$', 1) AS INT)) AS TIMESTAMP) END AS ts5
    FROM texts
),
typed AS (
    SELECT *,
        coalesce(ts1, ts2, ts3, ts4, ts5) AS order_ts,
        CASE WHEN ts1 IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss' WHEN ts2 IS NOT NULL THEN 'yyyy-MM-dd'
             WHEN ts3 IS NOT NULL THEN 'dd/MM/yyyy' WHEN ts4 IS NOT NULL THEN 'dd-MM-yyyy'
             WHEN ts5 IS NOT NULL THEN 'dd MMM yyyy' END AS date_pattern,
        CAST(coalesce(ts1, ts2, ts3, ts4, ts5) AS DATE) AS order_date_parsed,
        CASE WHEN regexp_matches(p_txt, '^(?i)(?:₹|rs\.|rs|inr)? *(-?[0-9]+(?:,[0-9]+)*(?:\.[0-9]{1,2})?)$')
             THEN try_cast(replace(regexp_extract(p_txt,
                  '^(?i)(?:₹|rs\.|rs|inr)? *(-?[0-9]+(?:,[0-9]+)*(?:\.[0-9]{1,2})?)$', 1), ',', '')
                  AS DECIMAL(18,2)) END AS price,
        CASE lower(cat_txt)
            WHEN 'electronics' THEN 'Electronics' WHEN 'electronic' THEN 'Electronics'
            WHEN 'fashion' THEN 'Fashion' WHEN 'fashions' THEN 'Fashion'
            WHEN 'home & kitchen' THEN 'Home & Kitchen' WHEN 'home and kitchen' THEN 'Home & Kitchen'
            WHEN 'beauty & personal care' THEN 'Beauty & Personal Care' WHEN 'beauty' THEN 'Beauty & Personal Care'
            WHEN 'books' THEN 'Books' WHEN 'book' THEN 'Books'
            WHEN 'sports & fitness' THEN 'Sports & Fitness' WHEN 'sports' THEN 'Sports & Fitness'
            WHEN 'grocery & gourmet' THEN 'Grocery & Gourmet' WHEN 'grocery' THEN 'Grocery & Gourmet'
            WHEN 'toys & games' THEN 'Toys & Games' WHEN 'toys' THEN 'Toys & Games'
            ELSE cat_txt END AS category_std,
        CASE lower(pay_txt)
            WHEN 'upi' THEN 'UPI' WHEN 'cash on delivery' THEN 'Cash on Delivery' WHEN 'cod' THEN 'Cash on Delivery'
            WHEN 'credit card' THEN 'Credit Card' WHEN 'cc' THEN 'Credit Card'
            WHEN 'debit card' THEN 'Debit Card' WHEN 'dc' THEN 'Debit Card'
            WHEN 'net banking' THEN 'Net Banking' WHEN 'netbanking' THEN 'Net Banking'
            WHEN 'wallet' THEN 'Wallet' WHEN 'e-wallet' THEN 'Wallet'
            WHEN 'emi' THEN 'EMI' WHEN 'no cost emi' THEN 'EMI'
            WHEN 'pay later' THEN 'Pay Later' WHEN 'bnpl' THEN 'Pay Later'
            ELSE pay_txt END AS payment_std,
        CASE lower(status_txt)
            WHEN 'delivered' THEN 'Delivered' WHEN 'returned' THEN 'Returned'
            WHEN 'cancelled' THEN 'Cancelled' WHEN 'return requested' THEN 'Return Requested'
            ELSE status_txt END AS status_std,
        array_to_string(list_transform(string_split(lower(state_txt), ' '),
                                       lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state_std,
        CASE WHEN member_txt IN ('y', 'yes', 'true', '1') THEN TRUE
             WHEN member_txt IN ('n', 'no', 'false', '0') THEN FALSE END AS member_std
    FROM date_parts
),
checked AS (
    SELECT *,
        order_date_parsed IS NULL AS bad_date,
        coalesce(price <= 0, TRUE) AS bad_price,
        coalesce(quantity < 1, TRUE) AS bad_quantity,
        coalesce(discount_pct < 0 OR discount_pct > 100, FALSE) AS bad_discount,
        round(price * CAST(quantity AS DECIMAL(10,0))
              * CAST(100 - coalesce(discount_pct, 0) AS DECIMAL(7,4)) * 0.01, 2) AS line_revenue
    FROM typed
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
),
clean AS (
    SELECT txn_id, order_id, line_no, order_date_parsed AS order_date,
        CAST(year(order_date_parsed) AS INT) AS order_year, customer_id, product_id,
        category_std AS category, quantity, price AS unit_price, discount_pct,
        CAST(line_revenue AS DECIMAL(18,2)) AS revenue, payment_std AS payment_method,
        state_std AS state, member_std AS is_member, festival, status_std AS order_status,
        coalesce(status_std = 'Cancelled', FALSE) AS cancelled,
        coalesce(status_std IN ('Returned', 'Return Requested'), FALSE) AS returned,
        CASE WHEN delivery_days BETWEEN 0 AND 60 THEN delivery_days END AS delivery_days,
        CASE WHEN customer_rating BETWEEN 1 AND 5 THEN customer_rating END AS customer_rating,
        source_file, ingested_at
    FROM checked
    WHERE NOT (bad_date OR bad_price OR bad_quantity OR bad_discount)
),
sales AS (
    SELECT * FROM clean WHERE NOT cancelled
)
