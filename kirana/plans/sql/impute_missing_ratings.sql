, l AS (SELECT * FROM clean WHERE NOT cancelled),
bp AS (SELECT product_id, avg(customer_rating) AS p FROM l GROUP BY product_id),
bc AS (SELECT category, avg(customer_rating) AS c FROM l GROUP BY category),
ov AS (SELECT avg(customer_rating) AS o FROM l)
SELECT l.txn_id, coalesce(l.customer_rating, bp.p, bc.c, ov.o) AS customer_rating,
       l.customer_rating IS NULL AS imputed,
       CASE WHEN l.customer_rating IS NOT NULL THEN 'observed' WHEN bp.p IS NOT NULL THEN 'product'
            WHEN bc.c IS NOT NULL THEN 'category' ELSE 'overall' END AS source
FROM l LEFT JOIN bp USING (product_id) LEFT JOIN bc ON bc.category IS NOT DISTINCT FROM l.category, ov
