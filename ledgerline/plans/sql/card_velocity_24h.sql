-- Per card, transactions in the trailing 24 hours and hour, ends inclusive.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), e AS (SELECT transaction_id, card_number, txn_ts, epoch_us(txn_ts) AS us FROM t)
SELECT transaction_id, card_number, txn_ts,
  count(*) OVER (PARTITION BY card_number ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) AS txns_24h,
  count(*) OVER (PARTITION BY card_number ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS txns_1h
FROM e
