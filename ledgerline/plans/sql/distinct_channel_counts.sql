-- Exact distinct counts per customer segment.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), c AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts DESC) = 1
), j AS (SELECT t.*, upper(trim(c.segment, ' ' || chr(9))) AS seg FROM t JOIN c ON t.customer_id = c.customer_id)
SELECT seg AS segment, count(DISTINCT customer_id) AS customers, count(DISTINCT account_id) AS accounts, count(DISTINCT channel) AS channels,
  count(DISTINCT merchant_id) AS merchants, count(DISTINCT customer_id) FILTER (WHERE channel = 'online') AS online_customers,
  count(DISTINCT account_id) FILTER (WHERE txn_status = 'FAILED') AS failed_accounts
FROM j GROUP BY seg
