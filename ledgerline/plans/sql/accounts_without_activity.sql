-- Accounts with no card transaction (NOT EXISTS).
SELECT account_id, customer_id, account_type, account_status, opened_date FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM card_txns c WHERE c.account_id = a.account_id)
