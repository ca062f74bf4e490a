-- Transaction measures at month x category, recomputed from rows.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
)
SELECT CAST(date_trunc('month', CAST(t.txn_ts AS DATE)) AS DATE) AS month, m.category, count(*) AS txn_count,
  CAST(sum(abs(t.amount)) AS DECIMAL(25,2)) AS total_volume, count(DISTINCT t.customer_id) AS customers,
  CAST(sum(abs(t.amount)) AS DOUBLE) / count(*) AS avg_ticket, (count(*) FILTER (WHERE t.txn_status = 'FAILED')) / count(*) AS failed_rate
FROM t LEFT JOIN merchants m ON m.merchant_id = t.merchant_id GROUP BY 1, 2
