-- One debit-spend column per listed category.
WITH t AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_ts DESC) = 1
), d AS (
  SELECT t.customer_id, m.category, abs(t.amount) AS a
  FROM t JOIN merchants m USING (merchant_id)
  WHERE t.customer_id IS NOT NULL AND upper(trim(t.txn_type, ' ' || chr(9))) = 'DEBIT'
)
SELECT customer_id,
  CAST(sum(a) FILTER (WHERE category = 'Grocery') AS DECIMAL(25,2)) AS grocery,
  CAST(sum(a) FILTER (WHERE category = 'Fuel') AS DECIMAL(25,2)) AS fuel,
  CAST(sum(a) FILTER (WHERE category = 'Restaurants') AS DECIMAL(25,2)) AS restaurants,
  CAST(sum(a) FILTER (WHERE category = 'Lodging') AS DECIMAL(25,2)) AS lodging,
  CAST(sum(a) FILTER (WHERE category = 'Airlines') AS DECIMAL(25,2)) AS airlines,
  CAST(sum(a) FILTER (WHERE category = 'Electronics') AS DECIMAL(25,2)) AS electronics,
  CAST(sum(a) FILTER (WHERE category = 'Misc Retail') AS DECIMAL(25,2)) AS misc_retail
FROM d GROUP BY customer_id
