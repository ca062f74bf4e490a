-- Payments that the feed's last day added or changed, with the columns that differ.
WITH f AS (
  SELECT * FROM payments
  WHERE ingest_ts IS NULL OR ingest_ts < (SELECT date_trunc('day', max(ingest_ts)) FROM payments)
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC NULLS LAST) = 1),
l AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC NULLS LAST) = 1),
j AS (
  SELECT coalesce(f.txn_id, l.txn_id) AS txn_id, f.txn_id IS NULL AS no_source, l.txn_id IS NULL AS no_target,
    list_filter([CASE WHEN f.account_id IS DISTINCT FROM l.account_id THEN 'account_id' END,
                 CASE WHEN f.merchant_id IS DISTINCT FROM l.merchant_id THEN 'merchant_id' END,
                 CASE WHEN f.event_ts IS DISTINCT FROM l.event_ts THEN 'event_ts' END,
                 CASE WHEN f.amount IS DISTINCT FROM l.amount THEN 'amount' END,
                 CASE WHEN f.currency IS DISTINCT FROM l.currency THEN 'currency' END,
                 CASE WHEN f.status IS DISTINCT FROM l.status THEN 'status' END,
                 CASE WHEN f.payment_type IS DISTINCT FROM l.payment_type THEN 'payment_type' END,
                 CASE WHEN f.processor IS DISTINCT FROM l.processor THEN 'processor' END], lambda x: x IS NOT NULL) AS d
  FROM f FULL JOIN l ON f.txn_id = l.txn_id
)
SELECT txn_id, CASE WHEN no_source THEN 'MISSING_IN_SOURCE' WHEN no_target THEN 'MISSING_IN_TARGET'
  WHEN len(d) > 0 THEN 'MISMATCH' ELSE 'MATCH' END AS result,
  CASE WHEN NOT no_source AND NOT no_target AND len(d) > 0 THEN d ELSE CAST([] AS VARCHAR[]) END AS diff_columns
FROM j
WHERE no_source OR no_target OR len(d) > 0
