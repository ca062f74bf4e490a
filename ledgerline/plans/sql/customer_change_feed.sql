-- Change feed between the customer table at 2025-01-01 and at 2025-07-01.
WITH b0 AS (
  SELECT * FROM (
    SELECT *, upper(trim(operation, ' ' || chr(9))) AS o FROM customer_cdc WHERE _ingest_ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  ) WHERE o IN ('I', 'INSERT', 'U', 'UPDATE', 'UPSERT', 'D', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC, updated_ts DESC, _ingest_ts DESC) = 1
), a0 AS (
  SELECT * FROM (
    SELECT *, upper(trim(operation, ' ' || chr(9))) AS o FROM customer_cdc WHERE _ingest_ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  ) WHERE o IN ('I', 'INSERT', 'U', 'UPDATE', 'UPSERT', 'D', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC, updated_ts DESC, _ingest_ts DESC) = 1
), b AS (SELECT * FROM b0 WHERE o NOT IN ('D', 'DELETE')), a AS (SELECT * FROM a0 WHERE o NOT IN ('D', 'DELETE'))
SELECT a.customer_id, 'insert' AS _change_type, a.legal_name, a.email, a.segment, a.risk_rating, a.kyc_status, a.country, a.aml_risk_score FROM a WHERE a.customer_id NOT IN (SELECT customer_id FROM b)
UNION ALL SELECT b.customer_id, 'delete' AS _change_type, b.legal_name, b.email, b.segment, b.risk_rating, b.kyc_status, b.country, b.aml_risk_score FROM b WHERE b.customer_id NOT IN (SELECT customer_id FROM a)
UNION ALL SELECT b.customer_id, 'update_preimage' AS _change_type, b.legal_name, b.email, b.segment, b.risk_rating, b.kyc_status, b.country, b.aml_risk_score FROM b JOIN a USING (customer_id) WHERE b.legal_name IS DISTINCT FROM a.legal_name OR b.email IS DISTINCT FROM a.email OR b.phone IS DISTINCT FROM a.phone OR b.segment IS DISTINCT FROM a.segment OR b.risk_rating IS DISTINCT FROM a.risk_rating OR b.kyc_status IS DISTINCT FROM a.kyc_status OR b.address_line IS DISTINCT FROM a.address_line OR b.city IS DISTINCT FROM a.city OR b.state IS DISTINCT FROM a.state OR b.postal_code IS DISTINCT FROM a.postal_code OR b.country IS DISTINCT FROM a.country OR b.aml_risk_score IS DISTINCT FROM a.aml_risk_score
UNION ALL SELECT a.customer_id, 'update_postimage' AS _change_type, a.legal_name, a.email, a.segment, a.risk_rating, a.kyc_status, a.country, a.aml_risk_score FROM b JOIN a USING (customer_id) WHERE b.legal_name IS DISTINCT FROM a.legal_name OR b.email IS DISTINCT FROM a.email OR b.phone IS DISTINCT FROM a.phone OR b.segment IS DISTINCT FROM a.segment OR b.risk_rating IS DISTINCT FROM a.risk_rating OR b.kyc_status IS DISTINCT FROM a.kyc_status OR b.address_line IS DISTINCT FROM a.address_line OR b.city IS DISTINCT FROM a.city OR b.state IS DISTINCT FROM a.state OR b.postal_code IS DISTINCT FROM a.postal_code OR b.country IS DISTINCT FROM a.country OR b.aml_risk_score IS DISTINCT FROM a.aml_risk_score
