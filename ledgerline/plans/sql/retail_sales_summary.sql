-- Sales per product category and month.
SELECT p.p_type AS category, CAST(date_trunc('month', o.o_orderdate) AS DATE) AS month, count(DISTINCT o.o_orderkey) AS orders,
  sum(l.l_quantity) AS units, sum(l_extendedprice * (1 - l_discount)) AS revenue, sum(l_extendedprice * (1 - l_discount)) / count(DISTINCT o.o_orderkey) AS avg_order_value,
  100 * avg(l.l_discount) AS avg_discount_pct
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey GROUP BY 1, 2
