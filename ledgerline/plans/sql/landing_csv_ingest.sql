-- Silver landing transactions.
WITH b AS (
  SELECT *,
    CASE WHEN regexp_full_match(txn_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(txn_date, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(txn_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(txn_ts || ' +00:00', '%Y-%m-%d %H:%M:%S %z') END AS ts,
    TRY_CAST(amount AS DECIMAL(15,2)) AS amt
  FROM landing_txn_rows
), s AS (
  SELECT * FROM b WHERE account_id IS NOT NULL AND amt IS NOT NULL AND txn_type IN ('DEBIT', 'CREDIT')
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _file_modified DESC, _file_path DESC, _line_number DESC) = 1
), silver AS (
  SELECT transaction_id, account_id, customer_id, d AS txn_date, ts AS txn_ts, amt AS amount, txn_type, merchant_name, mcc_code,
    CASE mcc_code WHEN '0000' THEN 'Payroll / Internal' WHEN '4511' THEN 'Airlines' WHEN '5200' THEN 'Home Improvement'
      WHEN '5411' THEN 'Grocery Stores' WHEN '5541' THEN 'Service Stations / Fuel' WHEN '5734' THEN 'Electronics / Software'
      WHEN '5732' THEN 'Electronics Stores' WHEN '5912' THEN 'Drug Stores / Pharmacies' WHEN '5944' THEN 'Jewelry Stores'
      WHEN '5999' THEN 'Online Retail / Misc' WHEN '6012' THEN 'Financial Institutions / Transfers' WHEN '6552' THEN 'Real Estate / Mortgage'
      ELSE 'Other (' || coalesce(mcc_code, '') || ')' END AS mcc_category,
    txn_type = 'DEBIT' AS is_debit, abs(amt) AS abs_amount, strftime(d, '%Y-%m') AS txn_month, _file_path AS _source_file
  FROM s
)
SELECT * FROM silver
