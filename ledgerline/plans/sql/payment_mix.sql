-- Top ten payment type and processor pairs.
WITH s AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) = 1
), p AS (
  SELECT coalesce(payment_type, 'unknown') AS payment_type, coalesce(processor, 'unknown') AS processor, count(*) AS txn_count,
    CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount, (count(*) FILTER (WHERE status = 'APPROVED')) / count(*) AS approved_share
  FROM s GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, payment_type, processor) AS INTEGER) AS rank, * FROM p
ORDER BY txn_count DESC, payment_type, processor LIMIT 10
