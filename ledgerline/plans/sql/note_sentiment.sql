-- Lexicon sentiment of each CRM note.
WITH n AS (
  SELECT * FROM interactions
  QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY _ingest_ts DESC) = 1
), sn AS (
  SELECT interaction_id, customer_id, lower(note_text) AS lt FROM n
  WHERE note_text IS NOT NULL AND NOT regexp_full_match(note_text, '\s*')
), p AS (
  SELECT interaction_id, customer_id,
    (lt LIKE '%thank%' OR lt LIKE '%prais%' OR lt LIKE '%satisfied%' OR lt LIKE '%happy%' OR lt LIKE '%quick%' OR lt LIKE '%agradeci%') AS pos,
    (lt LIKE '%complain%' OR lt LIKE '%disput%' OR lt LIKE '%unhappy%' OR lt LIKE '%threat%' OR lt LIKE '%declin%' OR lt LIKE '%unresolved%' OR lt LIKE '%never%' OR lt LIKE '%quejó%' OR lt LIKE '%escalat%') AS neg
  FROM sn
)
SELECT interaction_id, customer_id,
  CASE WHEN pos AND neg THEN 'mixed' WHEN pos THEN 'positive' WHEN neg THEN 'negative' ELSE 'neutral' END AS sentiment
FROM p
