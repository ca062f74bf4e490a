-- Sales per day and channel.
SELECT CAST(o.o_orderdate AS DATE) AS order_date, o.o_orderpriority AS channel, count(DISTINCT o.o_orderkey) AS orders,
  count(DISTINCT o.o_custkey) AS customers, sum(l_extendedprice * (1 - l_discount)) AS revenue, sum(l_extendedprice * (1 - l_discount)) / count(DISTINCT o.o_orderkey) AS revenue_per_order,
  sum(l.l_quantity) AS units
FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey GROUP BY 1, 2
