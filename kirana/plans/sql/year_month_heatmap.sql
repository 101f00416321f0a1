SELECT order_year,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 1) AS DOUBLE) AS m01,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 2) AS DOUBLE) AS m02,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 3) AS DOUBLE) AS m03,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 4) AS DOUBLE) AS m04,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 5) AS DOUBLE) AS m05,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 6) AS DOUBLE) AS m06,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 7) AS DOUBLE) AS m07,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 8) AS DOUBLE) AS m08,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 9) AS DOUBLE) AS m09,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 10) AS DOUBLE) AS m10,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 11) AS DOUBLE) AS m11,
    CAST(sum(revenue) FILTER (WHERE month(order_date) = 12) AS DOUBLE) AS m12,
    CAST(sum(revenue) AS DOUBLE) AS total
FROM sales GROUP BY order_year
