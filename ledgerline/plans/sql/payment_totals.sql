-- Latest-state payments by status, currency and month.
WITH s AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) = 1)
SELECT status, currency, CAST(date_trunc('month', CAST(event_ts AS DATE)) AS DATE) AS month, count(*) AS txn_count,
  sum(amount) AS total_amount FROM s GROUP BY 1, 2, 3
