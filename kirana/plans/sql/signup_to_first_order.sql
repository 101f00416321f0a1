, firsts AS (SELECT customer_id, min(order_date) AS first_d FROM sales WHERE customer_id IS NOT NULL GROUP BY 1),
people AS (
    SELECT c.signup_date, f.first_d, date_diff('day', c.signup_date, f.first_d) AS lag_days
    FROM customers c LEFT JOIN firsts f USING (customer_id) WHERE c.signup_date IS NOT NULL
)
SELECT CAST(year(signup_date) AS INT) AS signup_year, count(*) AS signups, count(first_d) AS buyers,
       count(*) FILTER (WHERE lag_days BETWEEN 0 AND 30) AS within_30,
       count(*) FILTER (WHERE lag_days < 0) AS before_signup,
       median(CAST(lag_days AS DOUBLE)) AS median_days
FROM people GROUP BY 1
