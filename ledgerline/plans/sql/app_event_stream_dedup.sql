-- One row per event id: the earliest-ingested copy, of several the least.
SELECT event_id, user_id, event_type, event_ts, ingest_ts FROM app_events WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, user_id NULLS FIRST, event_type NULLS FIRST, event_ts) = 1
