-- Versions, current versions and overlapping pairs per customer.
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
)
SELECT a.customer_id, count(*) AS versions, count(*) FILTER (WHERE a.__END_AT IS NULL) AS current_versions,
  (SELECT count(*) FROM h x JOIN h y ON x.customer_id = y.customer_id AND x.__START_AT < y.__START_AT
     WHERE x.customer_id = a.customer_id AND (x.__END_AT IS NULL OR x.__END_AT > y.__START_AT)) AS overlaps,
  CASE WHEN count(*) FILTER (WHERE a.__END_AT IS NULL) > 1 OR (SELECT count(*) FROM h x JOIN h y ON x.customer_id = y.customer_id AND x.__START_AT < y.__START_AT
     WHERE x.customer_id = a.customer_id AND (x.__END_AT IS NULL OR x.__END_AT > y.__START_AT)) > 0 THEN 'ERROR' ELSE 'OK' END AS status
FROM h a GROUP BY a.customer_id
