-- Merchant names equal ignoring case but spelled differently.
WITH s AS (SELECT lower(merchant_name) AS name_key, merchant_name, count(*) AS n FROM card_txns WHERE merchant_name IS NOT NULL GROUP BY 1, 2),
b AS (SELECT name_key, n AS best FROM s QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY n DESC, CAST(merchant_name AS BLOB) ASC) = 1)
SELECT name_key, count(*) AS spellings, sum(n) AS row_count, sum(n) - any_value(b.best) AS rows_lost
FROM s JOIN b USING (name_key) GROUP BY name_key HAVING count(*) > 1
