SELECT product_id, count(*) AS lines, count(*) / (SELECT count(*) FROM sales) AS share
FROM sales GROUP BY product_id
HAVING count(*) / (SELECT count(*) FROM sales) > 0.01
