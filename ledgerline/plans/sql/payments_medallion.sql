-- Daily merchant-currency payments gold over latest-state silver.
WITH s AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) = 1
)
SELECT CAST(event_ts AS DATE) AS event_date, merchant_id, currency, count(*) AS txn_count,
  CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
  count(*) FILTER (WHERE status = 'APPROVED') AS approved_count, count(*) FILTER (WHERE status = 'DECLINED') AS declined_count,
  count(*) FILTER (WHERE status = 'REVIEW') AS review_count,
  CAST(round(CAST(count(*) FILTER (WHERE status = 'DECLINED') AS DECIMAL(18,0)) / count(*), 4) AS DECIMAL(5,4)) AS decline_rate
FROM s GROUP BY ALL
