-- Typed fields of each app event's JSON metadata.
SELECT event_id, ingest_ts,
  CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN metadata_json ELSE '{}' END, '$.app_version') END AS app_version,
  CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN metadata_json ELSE '{}' END, '$.os') END AS os,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(CASE WHEN ok THEN metadata_json ELSE '{}' END, '$.session_duration_sec') AS INTEGER) END AS session_duration_sec,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(CASE WHEN ok THEN metadata_json ELSE '{}' END, '$.transaction_amount_usd') AS DECIMAL(18,2)) END AS transaction_amount_usd,
  CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN metadata_json ELSE '{}' END, '$.error_code') END AS error_code,
  ok AS parsed_ok
FROM (SELECT *, CASE WHEN coalesce(json_valid(metadata_json), false) THEN json_type(CASE WHEN coalesce(json_valid(metadata_json), false) THEN metadata_json ELSE '{}' END) = 'OBJECT' ELSE false END AS ok FROM app_events)
