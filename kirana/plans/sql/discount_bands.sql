, banded AS (
    SELECT *, CASE WHEN coalesce(discount_pct, 0) < 10 THEN '0-10'
                   WHEN coalesce(discount_pct, 0) < 20 THEN '10-20'
                   WHEN coalesce(discount_pct, 0) < 30 THEN '20-30'
                   WHEN coalesce(discount_pct, 0) < 50 THEN '30-50'
                   ELSE '50-100' END AS band
    FROM sales
)
SELECT category, band, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(unit_price * quantity) AS DECIMAL(18,2)) AS gross,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(unit_price * quantity) - sum(revenue) AS DECIMAL(18,2)) AS discount_given
FROM banded GROUP BY category, band
