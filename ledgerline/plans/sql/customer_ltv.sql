-- Orders, spend, order value and recency per retail customer.
WITH x AS (
  SELECT c.c_custkey AS customer_id, o.o_orderkey, o.o_orderdate, l_extendedprice * (1 - l_discount) AS lt
  FROM customer c LEFT JOIN orders o ON o.o_custkey = c.c_custkey LEFT JOIN lineitem l ON l.l_orderkey = o.o_orderkey
)
SELECT customer_id, count(DISTINCT o_orderkey) AS orders, sum(lt) AS total_spend,
  CASE WHEN count(DISTINCT o_orderkey) = 0 OR sum(lt) IS NULL OR sum(lt) = 0 THEN NULL ELSE sum(lt) / count(DISTINCT o_orderkey) END AS avg_order_value,
  CAST(min(o_orderdate) AS DATE) AS first_order, CAST(max(o_orderdate) AS DATE) AS last_order,
  CAST(date_diff('day', CAST(max(o_orderdate) AS DATE), DATE '2001-08-02') AS INTEGER) AS recency_days
FROM x GROUP BY customer_id
