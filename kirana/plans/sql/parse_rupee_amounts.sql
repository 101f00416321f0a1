SELECT unit_price AS raw, any_value(price) AS amount, count(*) AS row_count
FROM typed
GROUP BY unit_price
