-- Keyword class of each CRM note (latest export, non-blank text).
WITH n AS (
  SELECT * FROM interactions
  QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY _ingest_ts DESC) = 1
), sn AS (
  SELECT interaction_id, customer_id, interaction_ts, lower(note_text) AS lt FROM n
  WHERE note_text IS NOT NULL AND NOT regexp_full_match(note_text, '\s*')
)
SELECT interaction_id, customer_id, interaction_ts,
  CASE WHEN lt LIKE '%escalat%' OR lt LIKE '%supervisor%' OR lt LIKE '%regulator%' OR lt LIKE '%retention desk%' OR lt LIKE '%threatened%' THEN 'escalation'
       WHEN lt LIKE '%complain%' OR lt LIKE '%disput%' OR lt LIKE '%unhappy%' OR lt LIKE '%never explained%' OR lt LIKE '%declin%' OR lt LIKE '%quejó%' THEN 'complaint'
       WHEN lt LIKE '%prais%' OR lt LIKE '%thank%' OR lt LIKE '%satisfied%' OR lt LIKE '%happy%' OR lt LIKE '%agradeci%' THEN 'praise'
       ELSE 'inquiry' END AS category
FROM sn
