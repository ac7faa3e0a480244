-- First event of every order (smallest seq), copied unchanged.
WITH ev AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM order_events),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, order_no ORDER BY seq) AS rn FROM ev
)
SELECT run_id, order_no, event_type AS open_type, lots, ts AS open_ts, price AS open_price, sl, tp
FROM ranked WHERE rn = 1
