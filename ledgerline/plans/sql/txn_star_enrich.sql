-- Deduplicated transactions joined to account, customer and merchant.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), c AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts DESC) = 1
)
SELECT t.transaction_id, t.account_id, a.customer_id, t.merchant_id, t.amount, a.account_type, c.segment, c.region, m.category
FROM t JOIN accounts a ON t.account_id = a.account_id JOIN c ON c.customer_id = a.customer_id JOIN merchants m ON m.merchant_id = t.merchant_id
