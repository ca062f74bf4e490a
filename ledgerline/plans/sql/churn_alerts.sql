-- Churn alert rules over the weekly risk table.
WITH e AS (
  SELECT * FROM app_events
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL
    AND event_ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 91 DAY AND event_ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts ASC) = 1
), t AS (SELECT *, lower(trim(event_type, ' ' || chr(9))) AS et FROM e),
wk AS (
  SELECT user_id, CAST(date_trunc('week', CAST(event_ts AS DATE)) AS DATE) AS metric_week,
    CAST(date_diff('day', max(CAST(event_ts AS DATE)), DATE '2025-07-01') AS INTEGER) AS days_since_last_event,
    count(*) FILTER (WHERE et = 'app_open') AS app_opens, count(*) FILTER (WHERE et = 'transaction') AS transactions,
    count(*) FILTER (WHERE is_risk_signal) AS risk_signals, count(*) FILTER (WHERE et = 'failed_login') AS failed_logins,
    count(*) FILTER (WHERE et = 'app_crash') AS crashes, count(*) FILTER (WHERE et = 'support_call') AS support_calls
  FROM t GROUP BY 1, 2
), m AS (
  SELECT *, CASE WHEN app_opens = 0 THEN 'DORMANT' WHEN risk_signals > 3 THEN 'AT_RISK' WHEN transactions > 0 THEN 'ACTIVE'
    ELSE 'LOW_ACTIVITY' END AS engagement_health FROM wk
), r AS (
  SELECT *,
    CAST((CASE WHEN days_since_last_event > 30 THEN 40 WHEN risk_signals >= 3 THEN 25 WHEN failed_logins >= 2 THEN 15
      WHEN crashes >= 2 THEN 10 WHEN support_calls >= 1 THEN 10 ELSE 0 END)
    + (CASE WHEN app_opens = 0 THEN 30 WHEN app_opens > 0 AND transactions = 0 THEN 20 ELSE 0 END) AS INTEGER) AS rule_based_score,
    CASE WHEN days_since_last_event > 30 THEN 'CRITICAL' WHEN risk_signals >= 3 THEN 'HIGH'
      WHEN failed_logins >= 2 OR crashes >= 2 THEN 'MEDIUM' WHEN engagement_health = 'LOW_ACTIVITY' THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
    CASE WHEN days_since_last_event > 30 THEN 'WIN_BACK_CAMPAIGN' WHEN failed_logins >= 2 THEN 'TECH_SUPPORT'
      WHEN crashes >= 2 THEN 'UPGRADE_REMINDER' WHEN support_calls >= 1 THEN 'VIP_SUPPORT'
      WHEN app_opens > 0 AND transactions = 0 THEN 'INCENTIVE_OFFER' ELSE 'MONITOR' END AS recommended_action
  FROM m
), h AS (SELECT * FROM r WHERE risk_tier IN ('HIGH', 'CRITICAL'))
SELECT 'high_risk_vips' AS alert_name, count(*) AS value, CAST(max(rule_based_score) AS DOUBLE) AS extra, count(*) > 0 AS fired FROM h
UNION ALL SELECT 'churn_spike', count(*), round(avg(rule_based_score), 2), count(*) > 2 FROM h
