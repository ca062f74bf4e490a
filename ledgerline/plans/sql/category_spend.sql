-- Debit spend per customer, merchant category and month.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), d AS (
  SELECT t.customer_id, coalesce(m.category, 'Uncategorized') AS category,
    CAST(date_trunc('month', CAST(t.txn_ts AS DATE)) AS DATE) AS month, abs(t.amount) AS a
  FROM t LEFT JOIN merchants m USING (merchant_id)
  WHERE t.customer_id IS NOT NULL AND upper(trim(t.txn_type, ' ' || chr(9))) = 'DEBIT'
)
SELECT customer_id, category, month, count(*) AS debit_count, CAST(sum(a) AS DECIMAL(25,2)) AS total_spend,
  -- exact half-up rounding of the decimal mean (amounts are non-negative)
  CAST(((2 * CAST(sum(a) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(19,2)) AS avg_spend,
  max(a) AS max_spend
FROM d GROUP BY customer_id, category, month
