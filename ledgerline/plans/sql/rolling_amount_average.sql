-- Mean |amount| of each account's last five transactions.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
)
SELECT account_id, transaction_id, txn_ts,
  avg(CAST(abs(amount) AS DOUBLE)) OVER (PARTITION BY account_id ORDER BY txn_ts, transaction_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_avg_5
FROM t WHERE account_id IS NOT NULL
