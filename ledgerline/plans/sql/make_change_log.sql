-- Customer change log from the extract: inserts for all, updates and deletes on disjoint key ranges.
WITH c AS (
  SELECT * FROM bank_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts DESC) = 1
), r AS (SELECT *, row_number() OVER (ORDER BY customer_id) AS r, count(*) OVER () AS n FROM c)
SELECT customer_id, 'INSERT' AS op, r AS seq, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS change_ts, segment, email FROM r
UNION ALL
SELECT customer_id, 'UPDATE', n + r, TIMESTAMPTZ '2025-07-02 00:00:00+00',
  CASE WHEN lower(trim(segment, ' ' || chr(9))) = 'premium' THEN 'Retail' ELSE 'Premium' END, email
FROM r WHERE r % 100 IN (1, 2, 3, 4)
UNION ALL
SELECT customer_id, 'DELETE', 2 * n + r, TIMESTAMPTZ '2025-07-03 00:00:00+00', segment, email FROM r WHERE r % 100 = 5
