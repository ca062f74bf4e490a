-- One-percent sample by MD5 of transaction_id.
SELECT transaction_id, account_id, txn_ts, amount, _ingest_ts FROM card_txns
WHERE CAST(('0x' || substr(md5(transaction_id), 1, 8)) AS UBIGINT) % 100 = 0
