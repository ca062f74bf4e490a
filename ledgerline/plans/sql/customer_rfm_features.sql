-- Feature store per customer with silver transactions; transactions and notes are totalled apart.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), st AS (
  SELECT *, abs(amount) AS a, CAST(txn_ts AS DATE) AS d FROM t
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
  SELECT customer_id, count(*) AS interaction_count,
    count(*) FILTER (WHERE category = 'complaint') AS complaint_count,
    count(*) FILTER (WHERE category = 'escalation') AS escalation_count,
    count(*) FILTER (WHERE category = 'praise') AS praise_count,
    avg(CASE WHEN pos AND neg THEN -0.3 WHEN pos THEN 1.0 WHEN neg THEN -1.0 ELSE 0.0 END) AS avg_sentiment_score
  FROM cls GROUP BY customer_id
), tf AS (
  SELECT customer_id, max(d) AS last_txn_date, date_diff('day', max(d), DATE '2025-07-01') AS days_since_last_txn, count(*) AS txn_count,
    count(DISTINCT date_trunc('month', d)) AS active_months, count(DISTINCT account_id) AS account_count, sum(a) AS total_amount,
    CAST((2 * sum(CAST(a * 100 AS HUGEINT)) + count(*)) // (2 * count(*)) AS DECIMAL(17,0)) / 100 AS avg_txn_amount,
    max(a) AS max_txn_amount, count(*) FILTER (WHERE txn_status = 'FAILED') AS failed_txn_count, count(DISTINCT channel) AS channel_diversity
  FROM st GROUP BY customer_id
)
SELECT tf.*, coalesce(interaction_count, 0) AS interaction_count, coalesce(complaint_count, 0) AS complaint_count,
  coalesce(escalation_count, 0) AS escalation_count, coalesce(praise_count, 0) AS praise_count, coalesce(avg_sentiment_score, 0.0) AS avg_sentiment_score
FROM tf LEFT JOIN nf USING (customer_id)
