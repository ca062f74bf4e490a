-- Running balance per account over completed transactions.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
)
SELECT account_id, transaction_id, txn_ts, amount,
  CAST(sum(amount) OVER (PARTITION BY account_id ORDER BY txn_ts, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS running_balance
FROM t WHERE account_id IS NOT NULL AND upper(trim(txn_status, ' ' || chr(9))) = 'COMPLETED'
