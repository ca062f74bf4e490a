-- Silver versus daily gold payment totals per date and overall.
WITH s AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) = 1
), st AS (SELECT CAST(event_ts AS DATE) AS event_date, sum(amount) AS silver_total FROM s GROUP BY 1),
gt AS (SELECT event_date, sum(total_amount) AS gold_total FROM (WITH s AS (   SELECT * FROM payments   QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) = 1 ) SELECT CAST(event_ts AS DATE) AS event_date, merchant_id, currency, count(*) AS txn_count,   CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,   count(*) FILTER (WHERE status = 'APPROVED') AS approved_count, count(*) FILTER (WHERE status = 'DECLINED') AS declined_count,   count(*) FILTER (WHERE status = 'REVIEW') AS review_count,   CAST(round(CAST(count(*) FILTER (WHERE status = 'DECLINED') AS DECIMAL(18,0)) / count(*), 4) AS DECIMAL(5,4)) AS decline_rate FROM s GROUP BY ALL) GROUP BY 1),
j AS (SELECT coalesce(st.event_date, gt.event_date) AS event_date, silver_total, gold_total FROM st FULL JOIN gt USING (event_date)),
a AS (SELECT event_date, silver_total, gold_total FROM j UNION ALL SELECT NULL, sum(silver_total), sum(gold_total) FROM j)
SELECT event_date, CAST(silver_total AS DECIMAL(38,2)) AS silver_total, CAST(gold_total AS DECIMAL(38,2)) AS gold_total,
  CAST(coalesce(gold_total, 0) - coalesce(silver_total, 0) AS DECIMAL(38,2)) AS delta,
  CASE WHEN silver_total = 0 THEN NULL ELSE 100.0 * CAST(coalesce(gold_total, 0) - coalesce(silver_total, 0) AS DOUBLE) / CAST(silver_total AS DOUBLE) END AS pct_delta,
  CASE WHEN event_date IS NULL THEN CASE WHEN abs(coalesce(100.0 * CAST(coalesce(gold_total, 0) - coalesce(silver_total, 0) AS DOUBLE) / CAST(nullif(silver_total, 0) AS DOUBLE), 0)) <= 0.0001 THEN 'PASS' ELSE 'FAIL' END
       ELSE CASE WHEN abs(coalesce(gold_total, 0) - coalesce(silver_total, 0)) <= 0.01 THEN 'PASS' ELSE 'FAIL' END END AS status
FROM a
