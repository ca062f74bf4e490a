-- Transaction ids occurring more than once, with distinct versions.
WITH v AS (SELECT transaction_id, count(*) AS n FROM card_txns GROUP BY ALL)
SELECT transaction_id, count(*) AS occurrences, (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns d WHERE d.transaction_id = c.transaction_id)) AS distinct_versions
FROM card_txns c GROUP BY transaction_id HAVING count(*) > 1
