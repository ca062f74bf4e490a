-- requires: crc32_of (CRC-32 of the UTF-8 text; DuckDB has no built-in)
-- Scored transactions per merchant.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), c AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts DESC) = 1
), j AS (
  SELECT t.transaction_id, t.customer_id, t.merchant_id, t.txn_ts, t.channel, abs(t.amount) AS a,
    coalesce(c.risk_tier = 'HIGH', false) AS h, coalesce(c.risk_tier = 'MEDIUM', false) AS md,
    coalesce(m.is_high_risk, false) AS r
  FROM t LEFT JOIN c USING (customer_id) LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
), s AS (
  SELECT *, CASE WHEN h AND r AND a > 1000 THEN 92 WHEN h AND r THEN 78 WHEN h AND a > 5000 THEN 72
    WHEN md AND r AND a > 500 THEN 65 WHEN h AND a > 1000 THEN 58 WHEN a > 8000 THEN 55 WHEN h THEN 45
    WHEN r THEN 38 WHEN md AND a > 2000 THEN 30 WHEN md THEN 22
    ELSE CAST(crc32_of(transaction_id) % 16 + 5 AS INTEGER) END AS risk_score FROM j
)
, lv AS (
  SELECT *, CASE WHEN risk_score >= 70 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level FROM s
)
SELECT merchant_id, count(*) AS txn_count, CAST(sum(a) AS DECIMAL(25,2)) AS total_amount,
  count(*) FILTER (WHERE risk_level = 'HIGH') AS high_count, count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_count,
  CAST(sum(CASE WHEN risk_level = 'HIGH' THEN a ELSE 0 END) AS DECIMAL(25,2)) AS high_risk_amount,
  (count(*) FILTER (WHERE risk_level = 'HIGH')) / count(*) AS high_rate, avg(risk_score) AS avg_score
FROM lv GROUP BY 1
