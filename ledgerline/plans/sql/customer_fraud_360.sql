-- Per customer spend, recency and dispute-confirmed fraud.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
)
SELECT customer_id, count(*) AS txn_count, CAST(sum(abs(amount)) AS DECIMAL(25,2)) AS total_spend,
  avg(CAST(abs(amount) AS DOUBLE)) AS avg_spend, max(abs(amount)) AS max_spend,
  date_diff('day', max(CAST(txn_ts AS DATE)), DATE '2025-07-01') AS days_since_last,
  count(*) FILTER (WHERE reported_fraud) AS fraud_count,
  (count(*) FILTER (WHERE reported_fraud)) / count(*) AS fraud_rate
FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
