-- Rows, columns, keys, duplicate-key groups and one-sided keys of the two extracts.
WITH l AS (SELECT customer_id, count(*) AS n FROM bank_customers WHERE _source = 'core_banking' GROUP BY 1),
r AS (SELECT customer_id, count(*) AS n FROM bank_customers WHERE _source = 'crm_export' GROUP BY 1)
SELECT 'left' AS side, (SELECT coalesce(sum(n), 0) FROM l) AS row_count, 17 AS column_count, (SELECT count(*) FROM l) AS distinct_keys,
  (SELECT count(*) FROM l WHERE n > 1) AS duplicate_key_groups,
  (SELECT count(*) FROM l WHERE customer_id NOT IN (SELECT customer_id FROM r)) AS keys_only_here
UNION ALL
SELECT 'right', (SELECT coalesce(sum(n), 0) FROM r), 17, (SELECT count(*) FROM r), (SELECT count(*) FROM r WHERE n > 1),
  (SELECT count(*) FROM r WHERE customer_id NOT IN (SELECT customer_id FROM l))
