-- One row of dashboard headline figures.
WITH r AS (
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), st AS (
  SELECT transaction_id, customer_id, txn_ts, abs(amount) AS a FROM t
  WHERE customer_id IS NOT NULL AND amount <> 0
), n AS (
  SELECT * FROM interactions
  QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY _ingest_ts DESC) = 1
), sn AS (
  SELECT customer_id, lower(note_text) AS lt FROM n
  WHERE customer_id IS NOT NULL AND note_text IS NOT NULL AND NOT regexp_full_match(note_text, '\s*')
), cls AS (
  SELECT customer_id,
    CASE WHEN lt LIKE '%escalat%' OR lt LIKE '%supervisor%' OR lt LIKE '%regulator%' OR lt LIKE '%retention desk%' OR lt LIKE '%threatened%' THEN 'escalation'
         WHEN lt LIKE '%complain%' OR lt LIKE '%disput%' OR lt LIKE '%unhappy%' OR lt LIKE '%never explained%' OR lt LIKE '%declin%' OR lt LIKE '%quejó%' THEN 'complaint'
         WHEN lt LIKE '%prais%' OR lt LIKE '%thank%' OR lt LIKE '%satisfied%' OR lt LIKE '%happy%' OR lt LIKE '%agradeci%' THEN 'praise'
         ELSE 'inquiry' END AS category,
    (lt LIKE '%thank%' OR lt LIKE '%prais%' OR lt LIKE '%satisfied%' OR lt LIKE '%happy%' OR lt LIKE '%quick%' OR lt LIKE '%agradeci%') AS pos,
    (lt LIKE '%complain%' OR lt LIKE '%disput%' OR lt LIKE '%unhappy%' OR lt LIKE '%threat%' OR lt LIKE '%declin%' OR lt LIKE '%unresolved%' OR lt LIKE '%never%' OR lt LIKE '%quejó%' OR lt LIKE '%escalat%') AS neg
  FROM sn
), nf AS (
  SELECT customer_id,
    count(*) FILTER (WHERE category = 'complaint') AS complaint_count,
    count(*) FILTER (WHERE category = 'escalation') AS escalation_count,
    avg(CASE WHEN pos AND neg THEN -0.3 WHEN pos THEN 1.0 WHEN neg THEN -1.0 ELSE 0.0 END) AS avg_sentiment
  FROM cls GROUP BY customer_id
), tf AS (
  SELECT customer_id, count(DISTINCT transaction_id) AS txn_count,
    date_diff('day', max(CAST(txn_ts AS DATE)), DATE '2025-07-01') AS days_since_last_txn,
    CAST(sum(a) AS DECIMAL(18,2)) AS total_amount
  FROM st WHERE customer_id IN (SELECT customer_id FROM bank_customers) GROUP BY customer_id
), f AS (
  SELECT tf.*, coalesce(nf.complaint_count, 0) AS complaint_count, coalesce(nf.escalation_count, 0) AS escalation_count,
    coalesce(nf.avg_sentiment, 0.0) AS avg_sentiment
  FROM tf LEFT JOIN nf USING (customer_id)
), s AS (
  SELECT *, CAST(least(greatest(
      (CASE WHEN days_since_last_txn > 120 THEN 30 WHEN days_since_last_txn > 90 THEN 22 WHEN days_since_last_txn > 60 THEN 14 WHEN days_since_last_txn > 30 THEN 6 ELSE 0 END)
    + (CASE WHEN complaint_count >= 3 THEN 25 WHEN complaint_count >= 2 THEN 18 WHEN complaint_count >= 1 THEN 10 ELSE 0 END)
    + (CASE WHEN escalation_count >= 2 THEN 20 WHEN escalation_count >= 1 THEN 12 ELSE 0 END)
    + (CASE WHEN avg_sentiment < -0.6 THEN 15 WHEN avg_sentiment < -0.3 THEN 10 WHEN avg_sentiment < 0 THEN 5 ELSE 0 END)
    + (CASE WHEN txn_count < 5 THEN 10 WHEN txn_count < 15 THEN 5 ELSE 0 END), 0), 100) AS DOUBLE) AS churn_score
  FROM f
)
SELECT customer_id, txn_count, days_since_last_txn, total_amount, complaint_count, escalation_count, avg_sentiment,
  churn_score, CASE WHEN churn_score >= 65 THEN 'HIGH' WHEN churn_score >= 35 THEN 'MEDIUM' ELSE 'LOW' END AS churn_risk_tier
FROM s
), t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), n AS (
  SELECT * FROM interactions
  QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY _ingest_ts DESC) = 1
), sn AS (
  SELECT customer_id, lower(note_text) AS lt FROM n
  WHERE customer_id IS NOT NULL AND note_text IS NOT NULL AND NOT regexp_full_match(note_text, '\s*')
), cls AS (
  SELECT customer_id,
    CASE WHEN lt LIKE '%escalat%' OR lt LIKE '%supervisor%' OR lt LIKE '%regulator%' OR lt LIKE '%retention desk%' OR lt LIKE '%threatened%' THEN 'escalation'
         WHEN lt LIKE '%complain%' OR lt LIKE '%disput%' OR lt LIKE '%unhappy%' OR lt LIKE '%never explained%' OR lt LIKE '%declin%' OR lt LIKE '%quejó%' THEN 'complaint'
         WHEN lt LIKE '%prais%' OR lt LIKE '%thank%' OR lt LIKE '%satisfied%' OR lt LIKE '%happy%' OR lt LIKE '%agradeci%' THEN 'praise'
         ELSE 'inquiry' END AS category,
    (lt LIKE '%thank%' OR lt LIKE '%prais%' OR lt LIKE '%satisfied%' OR lt LIKE '%happy%' OR lt LIKE '%quick%' OR lt LIKE '%agradeci%') AS pos,
    (lt LIKE '%complain%' OR lt LIKE '%disput%' OR lt LIKE '%unhappy%' OR lt LIKE '%threat%' OR lt LIKE '%declin%' OR lt LIKE '%unresolved%' OR lt LIKE '%never%' OR lt LIKE '%quejó%' OR lt LIKE '%escalat%') AS neg
  FROM sn

)
SELECT (SELECT count(DISTINCT customer_id) FROM bank_customers) AS customers,
  (SELECT count(*) FROM accounts WHERE account_status = 'ACTIVE') AS active_accounts,
  (SELECT count(DISTINCT transaction_id) FROM card_txns) AS transactions,
  (SELECT CAST(sum(abs(amount)) AS DECIMAL(25,2)) FROM t) AS total_volume,
  (SELECT count(*) FROM r WHERE churn_risk_tier = 'HIGH') AS high_risk_customers,
  (SELECT count(*) FROM cls WHERE category = 'complaint') AS complaints
