-- Raw and normalized change-log operation codes.
SELECT customer_id, seq, _ingest_ts, operation AS raw_operation,
  CASE WHEN upper(trim(operation, ' ' || chr(9))) IN ('I', 'INSERT') THEN 'INSERT'
       WHEN upper(trim(operation, ' ' || chr(9))) IN ('U', 'UPDATE') THEN 'UPDATE'
       WHEN upper(trim(operation, ' ' || chr(9))) = 'UPSERT' THEN 'UPSERT'
       WHEN upper(trim(operation, ' ' || chr(9))) IN ('D', 'DELETE') THEN 'DELETE'
       ELSE 'UNKNOWN' END AS op
FROM customer_cdc
