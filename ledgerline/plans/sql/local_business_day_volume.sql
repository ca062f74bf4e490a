-- Volume by merchant-local business date and zone.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), l AS (
  SELECT m.timezone, abs(t.amount) AS a, timezone(m.timezone, t.txn_ts) AS lt FROM t JOIN merchants m ON m.merchant_id = t.merchant_id
), h AS (
  SELECT CAST(lt AS DATE) AS business_date, timezone, hour(lt) AS hr, count(*) AS n FROM l GROUP BY 1, 2, 3
), p AS (SELECT business_date, timezone, hr FROM h QUALIFY row_number() OVER (PARTITION BY business_date, timezone ORDER BY n DESC, hr ASC) = 1)
SELECT CAST(lt AS DATE) AS business_date, l.timezone, count(*) AS txn_count, CAST(sum(a) AS DECIMAL(25,2)) AS total_volume,
  CAST(any_value(p.hr) AS INTEGER) AS peak_local_hour
FROM l JOIN p ON p.business_date = CAST(l.lt AS DATE) AND p.timezone = l.timezone GROUP BY 1, 2
