SELECT order_date, CAST(year(order_date) AS INT) AS cal_year, CAST(quarter(order_date) AS INT) AS cal_quarter,
       CAST(month(order_date) AS INT) AS cal_month, CAST(isodow(order_date) AS INT) AS iso_weekday,
       isodow(order_date) >= 6 AS weekend,
       CAST(year(order_date) - CASE WHEN month(order_date) < 4 THEN 1 ELSE 0 END AS INT) AS fiscal_year,
       CAST(CASE WHEN month(order_date) >= 4 THEN (month(order_date) - 4) // 3 + 1 ELSE 4 END AS INT) AS fiscal_quarter,
       count(*) AS lines
FROM clean GROUP BY order_date
