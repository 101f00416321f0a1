--standalone: list-price validity intervals per product.
WITH v AS (
    SELECT product_id, effective_from, max(mrp) AS mrp FROM price_changes WHERE mrp IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, CAST(row_number() OVER w AS INT) AS version, effective_from AS valid_from,
       lead(effective_from) OVER w AS valid_to, mrp, lead(effective_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY product_id ORDER BY effective_from)
