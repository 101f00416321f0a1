, versions AS (
  SELECT product_id, effective_from, max(mrp) AS mrp FROM price_changes WHERE mrp IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT * FROM (SELECT product_id, effective_from AS changed_at, mrp AS new_mrp,
                   lag(mrp) OVER (PARTITION BY product_id ORDER BY effective_from) AS old_mrp FROM versions)
  WHERE old_mrp <> new_mrp),
weeks AS (
  SELECT c.*, w.week, CAST(changed_at AS DATE) + CASE WHEN week > 0 THEN 7 * week - 6 ELSE 7 * week END AS first_day
  FROM changes c, (VALUES (-4), (-3), (-2), (-1), (1), (2), (3), (4)) w(week)),
sold AS (
  SELECT w.*, coalesce(sum(s.quantity), 0) AS quantity
  FROM weeks w LEFT JOIN sales s ON s.product_id = w.product_id AND s.order_date BETWEEN first_day AND first_day + 6
  GROUP BY ALL),
span AS (SELECT min(order_date) AS first_sale, max(order_date) AS last_sale FROM sales)
SELECT product_id, changed_at, CAST(week AS INTEGER) AS week, old_mrp, new_mrp,
  CASE WHEN first_day >= first_sale AND first_day + 6 <= last_sale THEN CAST(quantity AS BIGINT) END AS units
FROM sold, span
