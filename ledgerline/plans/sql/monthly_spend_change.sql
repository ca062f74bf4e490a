-- Monthly debit spend with the previous month present and the change.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), m AS (
  SELECT customer_id, CAST(date_trunc('month', CAST(txn_ts AS DATE)) AS DATE) AS month, sum(abs(amount)) AS spend
  FROM t WHERE customer_id IS NOT NULL AND upper(trim(txn_type, ' ' || chr(9))) = 'DEBIT' GROUP BY 1, 2
)
SELECT customer_id, month, CAST(spend AS DECIMAL(25,2)) AS spend,
  lag(month) OVER w AS prev_month, CAST(lag(spend) OVER w AS DECIMAL(25,2)) AS prev_spend,
  CAST(spend - lag(spend) OVER w AS DECIMAL(26,2)) AS change
FROM m WINDOW w AS (PARTITION BY customer_id ORDER BY month)
