-- Rows dropped by each card cleanse expectation (first failing rule).
WITH r AS (
  SELECT CASE WHEN transaction_id IS NULL THEN 'transaction_id_present' WHEN account_id IS NULL THEN 'account_id_present'
    WHEN txn_type IS NULL OR upper(trim(txn_type, ' ' || chr(9))) NOT IN ('DEBIT', 'CREDIT', 'REFUND', 'REVERSAL') THEN 'valid_txn_type' END AS rule
  FROM card_txns
)
SELECT rule, count(*) AS dropped_rows FROM r WHERE rule IS NOT NULL GROUP BY 1
