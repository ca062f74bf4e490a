-- Seed and merge parts of the ordered deduplicated transactions.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), n AS (SELECT transaction_id, txn_ts, row_number() OVER (ORDER BY txn_ts, transaction_id) AS row_no FROM t)
SELECT transaction_id, txn_ts, row_no, CASE WHEN row_no <= (SELECT count(*) FROM t) // 10 THEN 'seed' ELSE 'merge' END AS part FROM n
