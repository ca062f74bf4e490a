-- Viewing per title from stand-in sessions.
WITH s AS (
  SELECT user_id AS subscriber_id, event_id, event_id % 50 AS content_id, value / 10.0 AS watch_minutes, event_id % 3 = 0 AS completed,
    event_id % 5 AS buffering_events, CAST(ts AS DATE) AS view_date,
    CASE user_id % 3 WHEN 0 THEN 'basic' WHEN 1 THEN 'standard' ELSE 'premium' END AS plan,
    CASE event_id % 3 WHEN 0 THEN 'SD' WHEN 1 THEN 'HD' ELSE 'UHD' END AS quality
  FROM events WHERE event_type = 'view'
)
SELECT content_id, count(*) AS views, count(DISTINCT subscriber_id) AS viewers, sum(watch_minutes) AS watch_minutes,
  avg(watch_minutes) AS avg_minutes, 100.0 * count(*) FILTER (WHERE completed) / count(*) AS completion_pct FROM s GROUP BY 1
