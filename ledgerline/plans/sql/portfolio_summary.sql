-- Market value, cost, P&L and return per holding account in exact decimals.
WITH x AS (
  SELECT l.l_suppkey AS account_id, CAST(l.l_quantity AS DECIMAL(38,10)) AS q, CAST(p.p_retailprice AS DECIMAL(38,10)) AS px,
    CAST(l.l_extendedprice AS DECIMAL(38,10)) AS cost_basis
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
), a AS (
  SELECT account_id, count(*) AS positions, CAST(sum(q * px) AS DECIMAL(38,10)) AS market_value, CAST(sum(cost_basis) AS DECIMAL(38,10)) AS cost FROM x GROUP BY 1
)
SELECT account_id, positions, market_value, cost, CAST(market_value - cost AS DECIMAL(38,10)) AS unrealized_pnl,
  CASE WHEN cost = 0 THEN NULL ELSE CAST(100 * CAST(market_value - cost AS DOUBLE) / CAST(cost AS DOUBLE) AS DECIMAL(38,6)) END AS return_pct
FROM a
