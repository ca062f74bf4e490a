-- Latest extract row per customer.
SELECT * FROM bank_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts DESC) = 1
