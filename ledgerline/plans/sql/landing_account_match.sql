-- Landing rows matched to accounts on the number inside 'A<digits>'.
SELECT l._file_path, l._line_number, l.account_id,
  CASE WHEN regexp_full_match(l.account_id, 'A[0-9]+') THEN TRY_CAST(substr(l.account_id, 2) AS BIGINT) END AS account_key,
  a.account_id IS NOT NULL AS matched, a.account_type, a.account_status
FROM landing_txn_rows l LEFT JOIN accounts a
  ON a.account_id = CASE WHEN regexp_full_match(l.account_id, 'A[0-9]+') THEN TRY_CAST(substr(l.account_id, 2) AS BIGINT) END
