-- Surrogate key and NULL-safe change-detection hash of current customers.
WITH c AS (SELECT * FROM bank_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts DESC) = 1)
SELECT customer_id, md5(CAST(customer_id AS VARCHAR)) AS customer_sk,
  md5(concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), '\N'), coalesce(first_name, '\N'), coalesce(last_name, '\N'),
    coalesce(email, '\N'), coalesce(city, '\N'), coalesce(state, '\N'), coalesce(CAST(credit_score AS VARCHAR), '\N'),
    coalesce(CAST(annual_income AS VARCHAR), '\N'))) AS row_hash
FROM c
