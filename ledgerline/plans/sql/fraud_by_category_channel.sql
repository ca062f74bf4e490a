-- Daily fraud per merchant category and channel.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), d AS (
  SELECT CAST(t.txn_ts AS DATE) AS txn_date, coalesce(m.category, 'Uncategorized') AS category, t.channel,
    coalesce(t.reported_fraud, false) AS fraud, abs(t.amount) AS a
  FROM t LEFT JOIN merchants m USING (merchant_id)
)
SELECT txn_date, category, channel, count(*) AS txn_count, count(*) FILTER (WHERE fraud) AS fraud_count,
  CAST(sum(CASE WHEN fraud THEN a ELSE 0 END) AS DECIMAL(25,2)) AS fraud_amount, (count(*) FILTER (WHERE fraud)) / count(*) AS fraud_rate
FROM d GROUP BY 1, 2, 3
