-- Credit-score and income bands of current customers.
WITH c AS (SELECT * FROM bank_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts DESC) = 1)
SELECT customer_id, first_name || ' ' || last_name AS full_name, credit_score,
  CASE WHEN credit_score IS NULL THEN NULL WHEN credit_score >= 750 THEN 'EXCELLENT' WHEN credit_score >= 700 THEN 'GOOD'
       WHEN credit_score >= 650 THEN 'FAIR' ELSE 'POOR' END AS credit_band,
  annual_income,
  CASE WHEN annual_income IS NULL THEN NULL WHEN annual_income >= 150000 THEN 'HIGH' WHEN annual_income >= 75000 THEN 'MID'
       ELSE 'LOW' END AS income_band
FROM c
