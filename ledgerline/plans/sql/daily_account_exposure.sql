-- Daily risk-weighted exposure per account.
WITH h AS (
WITH d AS (SELECT DISTINCT * FROM customer_cdc),
k AS (
  SELECT *, CASE WHEN upper(trim(operation, ' ' || chr(9))) IN ('I', 'INSERT', 'U', 'UPDATE', 'UPSERT') THEN 'U'
                 WHEN upper(trim(operation, ' ' || chr(9))) IN ('D', 'DELETE') THEN 'D' END AS kind
  FROM d
), v AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_ts, seq, _ingest_ts) AS pos
  FROM k WHERE kind IS NOT NULL
),
g AS (
  SELECT *, sum(CASE WHEN kind = 'D' THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS grp,
    lead(updated_ts) OVER (PARTITION BY customer_id ORDER BY pos) AS next_ts
  FROM v
), f AS (
  SELECT customer_id, kind, updated_ts, next_ts,
    last_value(CASE WHEN kind = 'U' THEN legal_name END IGNORE NULLS) OVER w AS legal_name,
    last_value(CASE WHEN kind = 'U' THEN email END IGNORE NULLS) OVER w AS email,
    last_value(CASE WHEN kind = 'U' THEN phone END IGNORE NULLS) OVER w AS phone,
    last_value(CASE WHEN kind = 'U' THEN segment END IGNORE NULLS) OVER w AS segment,
    last_value(CASE WHEN kind = 'U' THEN risk_rating END IGNORE NULLS) OVER w AS risk_rating,
    last_value(CASE WHEN kind = 'U' THEN kyc_status END IGNORE NULLS) OVER w AS kyc_status,
    last_value(CASE WHEN kind = 'U' THEN address_line END IGNORE NULLS) OVER w AS address_line,
    last_value(CASE WHEN kind = 'U' THEN city END IGNORE NULLS) OVER w AS city,
    last_value(CASE WHEN kind = 'U' THEN state END IGNORE NULLS) OVER w AS state,
    last_value(CASE WHEN kind = 'U' THEN postal_code END IGNORE NULLS) OVER w AS postal_code,
    last_value(CASE WHEN kind = 'U' THEN country END IGNORE NULLS) OVER w AS country,
    last_value(CASE WHEN kind = 'U' THEN aml_risk_score END IGNORE NULLS) OVER w AS aml_risk_score
  FROM g
  WINDOW w AS (PARTITION BY customer_id, grp ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT customer_id, legal_name, email, phone, segment, risk_rating, kyc_status, address_line, city, state, postal_code,
  country, aml_risk_score, updated_ts AS __START_AT, next_ts AS __END_AT
FROM f WHERE kind = 'U' AND (next_ts IS NULL OR next_ts <> updated_ts)
), t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), f0 AS (
  SELECT t.*, abs(t.amount) AS exposure,
    CASE WHEN coalesce(m.is_high_risk, false) THEN 'high_risk'
         WHEN m.category IN ('Grocery', 'Misc Retail', 'Electronics', 'Books', 'Pharmacy') THEN 'retail'
         WHEN m.category IN ('Restaurants', 'Lodging') THEN 'hospitality'
         WHEN m.category IN ('Airlines', 'Taxi') THEN 'travel' ELSE 'general' END AS mcc_class
  FROM t LEFT JOIN merchants m ON m.merchant_id = t.merchant_id WHERE t.customer_id IS NOT NULL
), f AS (
  SELECT f0.*, f0.exposure * CASE mcc_class WHEN 'high_risk' THEN 1.50 WHEN 'retail' THEN 0.75 WHEN 'hospitality' THEN 0.75
      WHEN 'travel' THEN 1.00 ELSE 0.85 END AS rwa,
    h.segment AS customer_segment, h.country AS country_code, h.aml_risk_score, CAST(f0.txn_ts AS DATE) AS posting_date
  FROM f0 LEFT JOIN h ON h.customer_id = f0.customer_id AND h.__START_AT <= f0.txn_ts AND (h.__END_AT IS NULL OR f0.txn_ts < h.__END_AT)
)
SELECT posting_date, account_id, customer_segment, country_code, count(*) AS transaction_count,
  CAST(sum(exposure) AS DECIMAL(38,2)) AS gross_exposure, CAST(sum(rwa) AS DECIMAL(38,4)) AS risk_weighted_exposure,
  avg(aml_risk_score) AS avg_aml, max(aml_risk_score) AS max_aml, CAST(0.08 * sum(rwa) AS DECIMAL(38,4)) AS min_capital
FROM f WHERE account_id IS NOT NULL GROUP BY 1, 2, 3, 4
