--standalone: products with standard brand and the list price in force now.
WITH latest AS (
    SELECT product_id, arg_max(mrp, (effective_from, mrp)) AS latest_mrp
    FROM price_changes WHERE mrp IS NOT NULL GROUP BY product_id
),
counts AS (SELECT product_id, count(*) AS n FROM price_changes GROUP BY product_id)
SELECT p.product_id, trim(p.product_name) AS product_name, p.category, p.subcategory,
       upper(trim(p.brand)) AS brand, p.launch_date, p.is_active,
       coalesce(l.latest_mrp, p.mrp) AS current_mrp, CAST(coalesce(c.n, 0) AS BIGINT) AS price_changes
FROM products p LEFT JOIN latest l USING (product_id) LEFT JOIN counts c USING (product_id)
