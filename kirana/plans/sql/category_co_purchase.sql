, baskets AS (SELECT DISTINCT order_id, category FROM sales WHERE category IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
singles AS (SELECT category, count(*) AS c FROM baskets GROUP BY category),
pairs AS (
    SELECT a.category AS cat_a, b.category AS cat_b, count(*) AS together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category
    GROUP BY 1, 2
)
SELECT cat_a, cat_b, together, together / n AS support,
       (together / n) / ((sa.c / n) * (sb.c / n)) AS lift
FROM pairs JOIN singles sa ON sa.category = cat_a JOIN singles sb ON sb.category = cat_b, n
