, latest AS (
    SELECT txn_id, max(ingested_at) AS max_at FROM order_lines GROUP BY txn_id
),
per_file AS (
    SELECT o.source_file, o.txn_id, o.ingested_at, t.order_date_parsed
    FROM order_lines o
    JOIN (SELECT DISTINCT order_date, order_date_parsed FROM typed) t
      ON o.order_date IS NOT DISTINCT FROM t.order_date
)
SELECT p.source_file,
    count(*) AS row_count,
    count(DISTINCT p.txn_id) AS distinct_txn,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines o2 WHERE o2.source_file = p.source_file)) AS exact_repeats,
    count(*) FILTER (WHERE p.ingested_at < l.max_at) AS superseded,
    count(*) FILTER (WHERE p.order_date_parsed IS NOT NULL
                     AND p.ingested_at > CAST(p.order_date_parsed AS TIMESTAMP) + INTERVAL 7 DAY) AS late,
    count(*) FILTER (WHERE p.order_date_parsed IS NULL) AS unparsed_dates,
    min(p.ingested_at) AS first_ingest, max(p.ingested_at) AS last_ingest
FROM per_file p JOIN latest l ON p.txn_id = l.txn_id
GROUP BY p.source_file
