-- Passed and failed rows per landing expectation.
WITH b AS (SELECT *, TRY_CAST(amount AS DECIMAL(15,2)) AS amt FROM landing_txn_rows),
u AS (
  SELECT 'account_present' AS rule, count(*) FILTER (WHERE account_id IS NOT NULL) AS passed, count(*) AS n FROM b
  UNION ALL SELECT 'amount_present', count(*) FILTER (WHERE amt IS NOT NULL), count(*) FROM b
  UNION ALL SELECT 'valid_txn_type', count(*) FILTER (WHERE coalesce(txn_type IN ('DEBIT', 'CREDIT'), false)), count(*) FROM b
  UNION ALL SELECT 'mcc_4_chars', count(*) FILTER (WHERE coalesce(length(mcc_code) = 4, false)), count(*) FROM b
)
SELECT rule, passed, n - passed AS failed, round(100.0 * (n - passed) / n, 4) AS failed_pct FROM u
