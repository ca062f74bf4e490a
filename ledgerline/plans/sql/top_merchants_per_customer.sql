-- Top three merchants per customer by debit spend, ties kept.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), s AS (
  SELECT customer_id, merchant_id, sum(abs(amount)) AS spend, count(*) AS txn_count FROM t
  WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL AND upper(trim(txn_type, ' ' || chr(9))) = 'DEBIT'
  GROUP BY 1, 2
)
SELECT customer_id, merchant_id, CAST(spend AS DECIMAL(25,2)) AS spend, txn_count, CAST(r AS INTEGER) AS spend_rank FROM (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY spend DESC) AS r FROM s) WHERE r <= 3
