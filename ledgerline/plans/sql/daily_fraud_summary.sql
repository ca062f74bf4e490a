-- Daily volume, fraud count, amount, rate and top fraud category.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), d AS (
  SELECT CAST(t.txn_ts AS DATE) AS txn_date, coalesce(m.category, 'Uncategorized') AS category,
    coalesce(t.reported_fraud, false) AS fraud, abs(t.amount) AS a
  FROM t LEFT JOIN merchants m USING (merchant_id)
), top AS (
  SELECT txn_date, category AS top_fraud_category FROM (
    SELECT txn_date, category, count(*) AS n FROM d WHERE fraud GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY txn_date ORDER BY n DESC, category ASC) = 1
)
SELECT txn_date, count(*) AS txn_count, count(*) FILTER (WHERE fraud) AS fraud_count,
  CAST(sum(CASE WHEN fraud THEN a ELSE 0 END) AS DECIMAL(25,2)) AS fraud_amount,
  (count(*) FILTER (WHERE fraud)) / count(*) AS fraud_rate, any_value(top.top_fraud_category) AS top_fraud_category
FROM d LEFT JOIN top USING (txn_date) GROUP BY txn_date
