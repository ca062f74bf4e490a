-- Orders, customers, revenue and mean line value per region and day.
SELECT r.r_name AS region, CAST(o.o_orderdate AS DATE) AS order_date, count(DISTINCT o.o_orderkey) AS orders,
  count(DISTINCT o.o_custkey) AS active_customers, sum(l_extendedprice * (1 - l_discount)) AS revenue, avg(l_extendedprice * (1 - l_discount)) AS avg_line_value
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
  JOIN region r ON n.n_regionkey = r.r_regionkey JOIN lineitem l ON l.l_orderkey = o.o_orderkey GROUP BY 1, 2
