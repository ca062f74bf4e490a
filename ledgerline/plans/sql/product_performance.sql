-- Orders, units, revenue and margin per product.
SELECT p.p_partkey AS product_id, p.p_name AS product_name, p.p_type AS category, count(DISTINCT l.l_orderkey) AS orders,
  sum(l.l_quantity) AS units, sum(l_extendedprice * (1 - l_discount)) AS revenue, sum(l_extendedprice * (1 - l_discount)) - sum(l.l_quantity * 0.6 * p.p_retailprice) AS margin,
  CASE WHEN sum(l_extendedprice * (1 - l_discount)) = 0 THEN NULL ELSE 100 * (sum(l_extendedprice * (1 - l_discount)) - sum(l.l_quantity * 0.6 * p.p_retailprice)) / sum(l_extendedprice * (1 - l_discount)) END AS margin_pct
FROM part p JOIN lineitem l ON l.l_partkey = p.p_partkey GROUP BY 1, 2, 3
