-- Stateless cleanse of every raw card row.
WITH l AS (SELECT mcc_code, category FROM merchants QUALIFY row_number() OVER (PARTITION BY mcc_code ORDER BY merchant_id) = 1)
SELECT c.transaction_id, c.account_id, c.txn_ts, CAST(c.amount AS DECIMAL(18,2)) AS amount, upper(trim(c.txn_type, ' ' || chr(9))) AS txn_type,
  upper(c.currency) AS currency, c.mcc_code, coalesce(l.category, 'Other (' || coalesce(c.mcc_code, '') || ')') AS mcc_category, c._ingest_ts
FROM card_txns c LEFT JOIN l ON l.mcc_code = c.mcc_code
WHERE c.transaction_id IS NOT NULL AND c.account_id IS NOT NULL AND upper(trim(c.txn_type, ' ' || chr(9))) IN ('DEBIT', 'CREDIT', 'REFUND', 'REVERSAL')
