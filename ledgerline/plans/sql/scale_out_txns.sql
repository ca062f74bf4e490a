-- Deduplicated transactions replicated three times with new keys and shifted times.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
)
SELECT CASE WHEN k = 0 THEN transaction_id ELSE transaction_id || '#' || CAST(k AS VARCHAR) END AS transaction_id, CAST(k AS INTEGER) AS copy_no,
  account_id + k * 1000000000000 AS account_id, customer_id + k * 1000000000000 AS customer_id,
  txn_ts + k * INTERVAL 7 DAY AS txn_ts, amount, _ingest_ts + k * INTERVAL 7 DAY AS _ingest_ts
FROM t, range(3) r(k)
