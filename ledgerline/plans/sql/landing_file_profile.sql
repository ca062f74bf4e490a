-- Per landing file: rows, line range, modification time, channel column and distinct ids.
SELECT _file_path, count(*) AS row_count, min(_line_number) AS min_line, max(_line_number) AS max_line,
  max(_file_modified) AS _file_modified, bool_or(channel IS NOT NULL) AS has_channel, count(DISTINCT transaction_id) AS distinct_transactions
FROM landing_txn_rows GROUP BY _file_path
