-- |amount| minus the merchant mean |amount|.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), k AS (SELECT transaction_id, merchant_id, abs(amount) AS abs_amount FROM t WHERE merchant_id IS NOT NULL)
SELECT transaction_id, merchant_id, abs_amount,
  avg(CAST(abs_amount AS DOUBLE)) OVER (PARTITION BY merchant_id) AS merchant_mean,
  CAST(abs_amount AS DOUBLE) - avg(CAST(abs_amount AS DOUBLE)) OVER (PARTITION BY merchant_id) AS deviation
FROM k
