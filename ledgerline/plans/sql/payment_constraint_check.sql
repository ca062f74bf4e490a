-- Violations per payments constraint; the write is allowed only if none.
WITH v AS (
  SELECT 'not_null' AS constraint_name, count(*) FILTER (WHERE txn_id IS NULL OR account_id IS NULL OR merchant_id IS NULL
      OR event_ts IS NULL OR amount IS NULL OR currency IS NULL OR status IS NULL OR source_system IS NULL OR ingest_ts IS NULL) AS violations FROM payments
  UNION ALL SELECT 'chk_currency', count(*) FILTER (WHERE NOT (currency IN ('USD', 'EUR', 'GBP'))) FROM payments
  UNION ALL SELECT 'chk_status', count(*) FILTER (WHERE NOT (status IN ('APPROVED', 'DECLINED', 'REVIEW'))) FROM payments
  UNION ALL SELECT 'chk_amount', count(*) FILTER (WHERE NOT (amount >= 0)) FROM payments
)
SELECT constraint_name, violations, (SELECT sum(violations) FROM v) = 0 AS write_allowed FROM v
