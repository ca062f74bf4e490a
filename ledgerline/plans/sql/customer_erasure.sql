-- Rows to remove and to retain per customer whose last known change is a delete.
WITH w AS (
  SELECT *, upper(trim(operation, ' ' || chr(9))) AS o FROM customer_cdc
  WHERE o IN ('I', 'INSERT', 'U', 'UPDATE', 'UPSERT', 'D', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC, updated_ts DESC, _ingest_ts DESC) = 1
)
SELECT customer_id,
  (SELECT count(*) FROM bank_customers b WHERE b.customer_id = w.customer_id) AS profile_rows,
  (SELECT count(*) FROM interactions i WHERE i.customer_id = w.customer_id) AS interaction_rows,
  (SELECT count(*) FROM app_events e WHERE e.user_id = w.customer_id) AS app_event_rows,
  (SELECT count(*) FROM card_txns c WHERE c.customer_id = w.customer_id AND CAST(c.txn_ts AS DATE) < DATE '2025-07-01' - 2555) AS card_rows_erased,
  (SELECT count(*) FROM card_txns c WHERE c.customer_id = w.customer_id AND CAST(c.txn_ts AS DATE) >= DATE '2025-07-01' - 2555) AS card_rows_retained
FROM w WHERE o IN ('D', 'DELETE')
