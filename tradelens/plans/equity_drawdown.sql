-- Peak-to-trough falls of the closing balances, starting from the deposit.
WITH ev AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM order_events),
closes AS (SELECT run_id, seq, balance, profit FROM ev WHERE balance IS NOT NULL),
dep AS (SELECT run_id, arg_min(balance - coalesce(profit, 0.0), seq) AS deposit, count(*) AS n_closes FROM closes GROUP BY run_id),
peaks AS (
  SELECT c.run_id, c.balance,
    greatest(d.deposit, max(c.balance) OVER (PARTITION BY c.run_id ORDER BY c.seq ROWS UNBOUNDED PRECEDING)) AS peak
  FROM closes c JOIN dep d USING (run_id)
)
SELECT d.run_id, CAST(d.n_closes AS BIGINT) AS n_closes,
  greatest(max(p.peak - p.balance), 0.0) AS max_drawdown,
  coalesce(greatest(max(CASE WHEN p.peak > 0 THEN (p.peak - p.balance) / p.peak END), 0.0), 0.0) AS max_drawdown_ratio
FROM dep d JOIN peaks p USING (run_id) GROUP BY d.run_id, d.n_closes
