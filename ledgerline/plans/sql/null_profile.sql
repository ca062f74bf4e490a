-- NULL count and share of every column of the twelve domain tables.
WITH u AS (
  SELECT 'merchants' AS table_name, 'merchant_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "merchant_id" IS NULL) AS null_count FROM merchants
  UNION ALL SELECT 'merchants' AS table_name, 'merchant_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "merchant_name" IS NULL) AS null_count FROM merchants
  UNION ALL SELECT 'merchants' AS table_name, 'mcc_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "mcc_code" IS NULL) AS null_count FROM merchants
  UNION ALL SELECT 'merchants' AS table_name, 'category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "category" IS NULL) AS null_count FROM merchants
  UNION ALL SELECT 'merchants' AS table_name, 'merchant_state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "merchant_state" IS NULL) AS null_count FROM merchants
  UNION ALL SELECT 'merchants' AS table_name, 'merchant_country' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "merchant_country" IS NULL) AS null_count FROM merchants
  UNION ALL SELECT 'merchants' AS table_name, 'timezone' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "timezone" IS NULL) AS null_count FROM merchants
  UNION ALL SELECT 'merchants' AS table_name, 'is_high_risk' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "is_high_risk" IS NULL) AS null_count FROM merchants
  UNION ALL SELECT 'merchants' AS table_name, 'onboarded_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "onboarded_date" IS NULL) AS null_count FROM merchants
  UNION ALL SELECT 'bank_customers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'first_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "first_name" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'last_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "last_name" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "email" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "phone" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "city" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "state" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'region' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "region" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'segment' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "segment" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'risk_tier' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "risk_tier" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'age_band' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "age_band" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'tenure_years' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tenure_years" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'credit_score' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "credit_score" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'annual_income' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "annual_income" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, 'signup_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "signup_date" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, '_ingest_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "_ingest_ts" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'bank_customers' AS table_name, '_source' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "_source" IS NULL) AS null_count FROM bank_customers
  UNION ALL SELECT 'accounts' AS table_name, 'account_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "account_id" IS NULL) AS null_count FROM accounts
  UNION ALL SELECT 'accounts' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count FROM accounts
  UNION ALL SELECT 'accounts' AS table_name, 'account_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "account_type" IS NULL) AS null_count FROM accounts
  UNION ALL SELECT 'accounts' AS table_name, 'branch' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "branch" IS NULL) AS null_count FROM accounts
  UNION ALL SELECT 'accounts' AS table_name, 'account_status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "account_status" IS NULL) AS null_count FROM accounts
  UNION ALL SELECT 'accounts' AS table_name, 'opened_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "opened_date" IS NULL) AS null_count FROM accounts
  UNION ALL SELECT 'accounts' AS table_name, 'credit_limit' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "credit_limit" IS NULL) AS null_count FROM accounts
  UNION ALL SELECT 'accounts' AS table_name, 'interest_rate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "interest_rate" IS NULL) AS null_count FROM accounts
  UNION ALL SELECT 'accounts' AS table_name, 'currency' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "currency" IS NULL) AS null_count FROM accounts
  UNION ALL SELECT 'card_txns' AS table_name, 'transaction_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "transaction_id" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'account_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "account_id" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'card_number' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "card_number" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'cardholder_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "cardholder_name" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'txn_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "txn_ts" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "amount" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'currency' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "currency" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'txn_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "txn_type" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'merchant_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "merchant_id" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'merchant_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "merchant_name" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'mcc_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "mcc_code" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'channel' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "channel" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'card_network' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "card_network" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'card_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "card_type" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'is_online' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "is_online" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'is_international' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "is_international" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'velocity_flag' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "velocity_flag" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'txn_status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "txn_status" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'auth_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "auth_code" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'source_system' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "source_system" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, '_ingest_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "_ingest_ts" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, '_source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "_source_file" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'card_txns' AS table_name, 'reported_fraud' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "reported_fraud" IS NULL) AS null_count FROM card_txns
  UNION ALL SELECT 'landing_txn_rows' AS table_name, '_file_path' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "_file_path" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, '_line_number' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "_line_number" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, '_file_modified' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "_file_modified" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, 'transaction_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "transaction_id" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, 'account_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "account_id" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, 'txn_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "txn_date" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, 'txn_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "txn_ts" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "amount" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, 'txn_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "txn_type" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, 'merchant_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "merchant_name" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, 'mcc_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "mcc_code" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "status" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'landing_txn_rows' AS table_name, 'channel' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "channel" IS NULL) AS null_count FROM landing_txn_rows
  UNION ALL SELECT 'interactions' AS table_name, 'interaction_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "interaction_id" IS NULL) AS null_count FROM interactions
  UNION ALL SELECT 'interactions' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count FROM interactions
  UNION ALL SELECT 'interactions' AS table_name, 'interaction_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "interaction_ts" IS NULL) AS null_count FROM interactions
  UNION ALL SELECT 'interactions' AS table_name, 'channel' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "channel" IS NULL) AS null_count FROM interactions
  UNION ALL SELECT 'interactions' AS table_name, 'agent_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "agent_id" IS NULL) AS null_count FROM interactions
  UNION ALL SELECT 'interactions' AS table_name, 'note_text' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "note_text" IS NULL) AS null_count FROM interactions
  UNION ALL SELECT 'interactions' AS table_name, 'source_system' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "source_system" IS NULL) AS null_count FROM interactions
  UNION ALL SELECT 'interactions' AS table_name, '_ingest_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "_ingest_ts" IS NULL) AS null_count FROM interactions
  UNION ALL SELECT 'app_events' AS table_name, 'event_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "event_id" IS NULL) AS null_count FROM app_events
  UNION ALL SELECT 'app_events' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count FROM app_events
  UNION ALL SELECT 'app_events' AS table_name, 'event_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "event_type" IS NULL) AS null_count FROM app_events
  UNION ALL SELECT 'app_events' AS table_name, 'event_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "event_ts" IS NULL) AS null_count FROM app_events
  UNION ALL SELECT 'app_events' AS table_name, 'is_risk_signal' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "is_risk_signal" IS NULL) AS null_count FROM app_events
  UNION ALL SELECT 'app_events' AS table_name, 'metadata_json' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "metadata_json" IS NULL) AS null_count FROM app_events
  UNION ALL SELECT 'app_events' AS table_name, 'ingest_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "ingest_ts" IS NULL) AS null_count FROM app_events
  UNION ALL SELECT 'customer_cdc' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'legal_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "legal_name" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "email" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "phone" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'segment' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "segment" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'risk_rating' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "risk_rating" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'kyc_status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "kyc_status" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'address_line' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "address_line" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "city" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "state" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'postal_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "postal_code" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "country" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'aml_risk_score' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "aml_risk_score" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'operation' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "operation" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'updated_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "updated_ts" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, 'seq' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "seq" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, '_batch_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "_batch_id" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'customer_cdc' AS table_name, '_ingest_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "_ingest_ts" IS NULL) AS null_count FROM customer_cdc
  UNION ALL SELECT 'payments' AS table_name, 'txn_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "txn_id" IS NULL) AS null_count FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'account_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "account_id" IS NULL) AS null_count FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'merchant_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "merchant_id" IS NULL) AS null_count FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'event_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "event_ts" IS NULL) AS null_count FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "amount" IS NULL) AS null_count FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'currency' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "currency" IS NULL) AS null_count FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "status" IS NULL) AS null_count FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'payment_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "payment_type" IS NULL) AS null_count FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'processor' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "processor" IS NULL) AS null_count FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'source_system' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "source_system" IS NULL) AS null_count FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'ingest_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "ingest_ts" IS NULL) AS null_count FROM payments
  UNION ALL SELECT 'policy_docs' AS table_name, 'doc_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "doc_id" IS NULL) AS null_count FROM policy_docs
  UNION ALL SELECT 'policy_docs' AS table_name, 'doc_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "doc_name" IS NULL) AS null_count FROM policy_docs
  UNION ALL SELECT 'policy_docs' AS table_name, 'doc_category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "doc_category" IS NULL) AS null_count FROM policy_docs
  UNION ALL SELECT 'policy_docs' AS table_name, 'body' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "body" IS NULL) AS null_count FROM policy_docs
  UNION ALL SELECT 'policy_docs' AS table_name, 'updated_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "updated_ts" IS NULL) AS null_count FROM policy_docs
  UNION ALL SELECT 'policy_questions' AS table_name, 'question_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "question_id" IS NULL) AS null_count FROM policy_questions
  UNION ALL SELECT 'policy_questions' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count FROM policy_questions
  UNION ALL SELECT 'policy_questions' AS table_name, 'asked_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "asked_ts" IS NULL) AS null_count FROM policy_questions
  UNION ALL SELECT 'policy_questions' AS table_name, 'question_text' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "question_text" IS NULL) AS null_count FROM policy_questions
  UNION ALL SELECT 'churn_outcomes' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count FROM churn_outcomes
  UNION ALL SELECT 'churn_outcomes' AS table_name, 'observed_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "observed_date" IS NULL) AS null_count FROM churn_outcomes
  UNION ALL SELECT 'churn_outcomes' AS table_name, 'churned' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "churned" IS NULL) AS null_count FROM churn_outcomes
  UNION ALL SELECT 'churn_outcomes' AS table_name, 'closure_reason' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "closure_reason" IS NULL) AS null_count FROM churn_outcomes
)
SELECT table_name, column_name, row_count, null_count, round(100.0 * null_count / row_count, 4) AS null_pct FROM u
