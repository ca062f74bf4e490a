-- Daily active users and events by type over the lookback.
WITH e AS (
  SELECT * FROM app_events
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL
    AND event_ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 91 DAY AND event_ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts ASC) = 1
), t AS (SELECT *, lower(trim(event_type, ' ' || chr(9))) AS et FROM e)
SELECT CAST(event_ts AS DATE) AS event_date, count(DISTINCT user_id) AS active_users, count(*) AS events,
  count(*) FILTER (WHERE et = 'app_open') AS app_opens, count(*) FILTER (WHERE et = 'transaction') AS transactions,
  count(*) FILTER (WHERE is_risk_signal) AS risk_signals, count(*) FILTER (WHERE et = 'failed_login') AS failed_logins,
  count(*) FILTER (WHERE et = 'app_crash') AS crashes, count(*) FILTER (WHERE et = 'support_call') AS support_calls
FROM t GROUP BY 1
