-- Passed and failed rows per card data-quality rule.
WITH k AS (SELECT DISTINCT mcc_code FROM merchants),
r AS (
  SELECT transaction_id IS NOT NULL AS id_present, amount <> 0 AS amount_nonzero,
    regexp_full_match(card_number, '[0-9]{16}') AS card_16_digits, mcc_code IN (SELECT mcc_code FROM k) AS known_mcc,
    upper(trim(txn_type, ' ' || chr(9))) IN ('DEBIT', 'CREDIT', 'REFUND', 'REVERSAL') AS valid_type, currency IN ('USD', 'EUR', 'GBP') AS valid_currency
  FROM card_txns
), u AS (
  SELECT 'id_present' AS rule, count(*) FILTER (WHERE id_present) AS passed, count(*) AS n FROM r
  UNION ALL SELECT 'amount_nonzero', count(*) FILTER (WHERE amount_nonzero), count(*) FROM r
  UNION ALL SELECT 'card_16_digits', count(*) FILTER (WHERE card_16_digits), count(*) FROM r
  UNION ALL SELECT 'known_mcc', count(*) FILTER (WHERE known_mcc), count(*) FROM r
  UNION ALL SELECT 'valid_type', count(*) FILTER (WHERE valid_type), count(*) FROM r
  UNION ALL SELECT 'valid_currency', count(*) FILTER (WHERE valid_currency), count(*) FROM r
)
SELECT rule, passed, n - passed AS failed, round(100.0 * (n - passed) / n, 4) AS failed_pct FROM u
