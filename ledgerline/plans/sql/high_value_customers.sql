-- Customers with debit spend over 1,000, split by category.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), d AS (
  SELECT a.customer_id, coalesce(m.category, 'Uncategorized') AS category, abs(t.amount) AS x
  FROM t JOIN accounts a ON t.account_id = a.account_id LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
  WHERE upper(trim(t.txn_type, ' ' || chr(9))) = 'DEBIT'
), tot AS (SELECT customer_id, sum(x) AS customer_total FROM d GROUP BY 1 HAVING sum(x) > 1000)
SELECT d.customer_id, d.category, CAST(sum(x) AS DECIMAL(25,2)) AS category_spend, CAST(any_value(tot.customer_total) AS DECIMAL(25,2)) AS customer_total,
  CAST(sum(x) AS DOUBLE) / CAST(any_value(tot.customer_total) AS DOUBLE) AS share
FROM d JOIN tot USING (customer_id) GROUP BY 1, 2
