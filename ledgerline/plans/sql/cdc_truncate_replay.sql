-- Current customer state after a truncate event at the lower median seq discards all earlier changes.
WITH cut AS (
  SELECT seq AS cut FROM (SELECT seq, row_number() OVER (ORDER BY seq) AS i, count(*) OVER () AS n FROM customer_cdc)
  WHERE i = (n + 1) // 2
), k AS (
  SELECT *, upper(trim(operation, ' ' || chr(9))) AS o FROM customer_cdc
  WHERE seq > (SELECT cut FROM cut) AND upper(trim(operation, ' ' || chr(9))) IN ('I', 'INSERT', 'U', 'UPDATE', 'UPSERT', 'D', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC, updated_ts DESC, _ingest_ts DESC) = 1
)
SELECT customer_id, legal_name, segment, kyc_status, seq FROM k WHERE o NOT IN ('D', 'DELETE')
