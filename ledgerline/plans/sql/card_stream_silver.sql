-- Silver card table: valid, masked, scored, latest row per transaction.
WITH k AS (SELECT DISTINCT mcc_code FROM merchants),
v AS (
  SELECT c.* FROM card_txns c
  WHERE c.transaction_id IS NOT NULL AND c.amount <> 0 AND regexp_full_match(c.card_number, '[0-9]{16}')
    AND c.mcc_code IN (SELECT mcc_code FROM k)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), s AS (
  SELECT transaction_id, account_id, customer_id, '****-****-****-' || right(card_number, 4) AS card_number_masked,
    sha256(lower(trim(cardholder_name, ' ' || chr(9)))) AS cardholder_token, txn_ts, amount, mcc_code, txn_status,
    CASE WHEN abs(amount) < 25 THEN 'micro' WHEN abs(amount) < 100 THEN 'small' WHEN abs(amount) < 500 THEN 'medium' ELSE 'large' END AS amount_bucket,
    mcc_code IN ('6011', '4829') AS is_high_risk_mcc,
    CAST((CASE WHEN coalesce(velocity_flag, false) THEN 30 ELSE 0 END) + (CASE WHEN abs(amount) > 400 THEN 25 ELSE 0 END)
      + (CASE WHEN mcc_code IN ('6011', '4829') THEN 20 ELSE 0 END) + (CASE WHEN coalesce(is_international, false) THEN 15 ELSE 0 END)
      + (CASE WHEN coalesce(is_online, false) THEN 10 ELSE 0 END) AS INTEGER) AS risk_score_raw,
    CAST(txn_ts AS DATE) AS event_date, CAST(hour(txn_ts) AS INTEGER) AS event_hour,
    merchant_id, card_network, is_online, is_international, velocity_flag
  FROM v
)
SELECT transaction_id, account_id, customer_id, card_number_masked, cardholder_token, txn_ts, amount, mcc_code, txn_status,
  amount_bucket, is_high_risk_mcc, risk_score_raw, event_date, event_hour FROM s
