-- Latest-state payments, one row per txn_id.
WITH s AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) = 1
)
SELECT txn_id, account_id, merchant_id, event_ts, amount, currency, status, ingest_ts FROM s
