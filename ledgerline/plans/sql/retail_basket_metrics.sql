-- Monthly orders, basket size and returned-line share.
WITH l AS (
  SELECT l_orderkey, count(*) AS lines, sum(l_quantity) AS units, count(*) FILTER (WHERE l_returnflag = 'R') AS returned
  FROM lineitem GROUP BY 1
)
SELECT CAST(date_trunc('month', o.o_orderdate) AS DATE) AS month, count(*) AS orders, avg(lines) AS avg_lines_per_order,
  avg(units) AS avg_units_per_order, sum(returned) / sum(lines) AS return_rate
FROM orders o JOIN l ON l.l_orderkey = o.o_orderkey GROUP BY 1
