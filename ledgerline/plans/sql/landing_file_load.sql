-- Every landing row once after two idempotent load runs.
SELECT _file_path, _line_number, _file_modified, transaction_id, account_id, customer_id, txn_date, txn_ts, amount, txn_type,
  merchant_name, mcc_code, status, channel FROM landing_txn_rows
