-- Rows of the SCD 1 customer table visible to the EU analyst group.
WITH e AS (
  SELECT *, upper(trim(operation, ' ' || chr(9))) AS o FROM customer_cdc
), k AS (
  SELECT * FROM e WHERE o IN ('I', 'INSERT', 'U', 'UPDATE', 'UPSERT', 'D', 'DELETE')
), w AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC, updated_ts DESC, _ingest_ts DESC) = 1
)
SELECT customer_id, legal_name, country, segment FROM w
WHERE o NOT IN ('D', 'DELETE') AND country IN ('AT', 'BE', 'BG', 'HR', 'CY', 'CZ', 'DK', 'EE', 'FI', 'FR', 'DE', 'GR', 'HU',
  'IE', 'IT', 'LV', 'LT', 'LU', 'MT', 'NL', 'PL', 'PT', 'RO', 'SK', 'SI', 'ES', 'SE')
