-- SCD 1 customer table as it stood at 2025-01-01 00:00 UTC: the greatest (seq, updated_ts, _ingest_ts) known change per customer; deletes remove.
WITH e AS (
  SELECT *, upper(trim(operation, ' ' || chr(9))) AS o FROM customer_cdc WHERE _ingest_ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
), k AS (
  SELECT * FROM e WHERE o IN ('I', 'INSERT', 'U', 'UPDATE', 'UPSERT', 'D', 'DELETE')
), w AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC, updated_ts DESC, _ingest_ts DESC) = 1
)
SELECT customer_id, legal_name, email, phone, segment, risk_rating, kyc_status, address_line, city, state,
  postal_code, country, aml_risk_score, seq
FROM w WHERE o NOT IN ('D', 'DELETE')
