-- Foreign keys without a parent row; NULL counts as one orphan value.
SELECT 'accounts.customer_id' AS relation, customer_id AS orphan_key, count(*) AS child_rows FROM accounts
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'card_txns.account_id', account_id, count(*) FROM card_txns
  WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'card_txns.merchant_id', merchant_id, count(*) FROM card_txns
  WHERE merchant_id IS NULL OR merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'payments.account_id', account_id, count(*) FROM payments
  WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'payments.merchant_id', merchant_id, count(*) FROM payments
  WHERE merchant_id IS NULL OR merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL) GROUP BY 2
