-- Valid claims per month of service and specialty; means are rounded half up in whole cents.
WITH c AS (
  SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingest_ts DESC) = 1
), s AS (
  SELECT *, CAST(claim_amount * 100 AS HUGEINT) AS cents, lower(trim(claim_status, ' ' || chr(9))) = 'denied' AS denied
  FROM c WHERE claim_amount > 0 AND submitted_date >= service_date
)
SELECT CAST(date_trunc('month', service_date) AS DATE) AS month, specialty, count(*) AS total_claims, sum(claim_amount) AS total_billed,
  CAST((2 * sum(cents) + count(*)) // (2 * count(*)) AS DECIMAL(14,0)) / 100 AS avg_amount,
  CAST((20000 * count(*) FILTER (WHERE denied) + count(*)) // (2 * count(*)) AS DECIMAL(14,0)) / 100 AS denial_rate
FROM s GROUP BY ALL
