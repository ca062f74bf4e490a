-- Bronze card rows with their UTC ingestion date.
SELECT transaction_id, account_id, txn_ts, amount, _ingest_ts, _source_file, CAST(_ingest_ts AS DATE) AS ingestion_date FROM card_txns
