-- Events breaking a basic rule, one row per (run_id, seq, rule).
WITH c AS (
  SELECT run_id, seq, order_no, event_type, lots, profit, balance, count(*) AS n_copies
  FROM order_events GROUP BY ALL
),
f AS (SELECT *, seq = min(seq) OVER (PARTITION BY run_id, order_no) AS is_first FROM c),
r AS (
  SELECT run_id, seq, 'zero_lots' AS rule, order_no, n_copies FROM f WHERE lots <= 0
  UNION ALL
  SELECT run_id, seq, 'unknown_type', order_no, n_copies FROM f
  WHERE event_type IS NULL OR event_type NOT IN ('buy', 'sell', 'buy limit', 'sell limit', 'buy stop', 'sell stop',
                                                 'modify', 'close', 's/l', 't/p', 'close at stop', 'delete')
  UNION ALL
  SELECT run_id, seq, 'half_close', order_no, n_copies FROM f WHERE (profit IS NULL) <> (balance IS NULL)
  UNION ALL
  SELECT run_id, seq, 'no_open', order_no, n_copies FROM f
  WHERE is_first AND (event_type IS NULL OR event_type NOT IN ('buy', 'sell', 'buy limit', 'sell limit', 'buy stop', 'sell stop'))
)
SELECT run_id, seq, rule, order_no, CAST(n_copies AS BIGINT) AS n_copies FROM r
