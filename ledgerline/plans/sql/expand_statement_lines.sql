-- One to five statement lines per account.
SELECT account_id, CAST(line_no AS INTEGER) AS line_no, account_id * 10 + line_no AS line_key
FROM accounts, LATERAL (SELECT unnest(range(1, 1 + CAST(account_id % 5 AS INTEGER) + 1)) AS line_no)
