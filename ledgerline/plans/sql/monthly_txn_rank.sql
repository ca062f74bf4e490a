-- Size rank within account and month, gaps after ties.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), k AS (
  SELECT account_id, CAST(date_trunc('month', CAST(txn_ts AS DATE)) AS DATE) AS txn_month, transaction_id,
    abs(amount) AS abs_amount FROM t WHERE account_id IS NOT NULL
)
SELECT account_id, txn_month, transaction_id, abs_amount,
  CAST(rank() OVER (PARTITION BY account_id, txn_month ORDER BY abs_amount DESC) AS INTEGER) AS size_rank
FROM k
