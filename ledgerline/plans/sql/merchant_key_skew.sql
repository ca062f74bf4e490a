-- Skew of merchant keys in the card feed.
WITH c AS (SELECT merchant_id, count(*) AS n FROM card_txns WHERE merchant_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS distinct_keys, min(n) AS min_count, max(n) AS max_count, avg(n) AS mean_count, stddev_samp(n) AS stddev_count,
  max(n) / avg(n) AS skew_ratio, (SELECT merchant_id FROM c ORDER BY n DESC, merchant_id ASC LIMIT 1) AS top_key,
  max(n) / sum(n) AS top_share FROM c
