-- Row counts per payments layer.
WITH s AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) = 1
), g AS (SELECT DISTINCT CAST(event_ts AS DATE), merchant_id, currency FROM s)
SELECT 'bronze' AS layer, (SELECT count(*) FROM payments) AS row_count, CAST(NULL AS BIGINT) AS expected, CAST(NULL AS BOOLEAN) AS ok
UNION ALL SELECT 'silver', (SELECT count(*) FROM s), (SELECT count(DISTINCT txn_id) FROM payments),
  (SELECT count(*) FROM s) = (SELECT count(DISTINCT txn_id) FROM payments)
UNION ALL SELECT 'gold', (SELECT count(*) FROM g), NULL, NULL
