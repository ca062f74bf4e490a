-- Ten largest declined or in-review payments above 1,000.
WITH s AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, txn_id ASC) AS INTEGER) AS rank, txn_id, account_id, merchant_id, amount, status, event_ts
FROM s WHERE status IN ('DECLINED', 'REVIEW') AND amount > 1000 ORDER BY amount DESC, txn_id ASC LIMIT 10
