-- Contact masks for the BI developer group.
WITH c AS (SELECT * FROM bank_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts DESC) = 1)
SELECT customer_id,
  CASE WHEN email IS NULL THEN NULL ELSE substr(email, 1, 2) || '***@' || CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) ELSE '' END END AS email,
  CASE WHEN phone IS NULL THEN NULL ELSE sha256(phone) END AS phone,
  segment, region
FROM c
