-- Each closing column is its last non-NULL value in seq order.
WITH ev AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM order_events)
SELECT run_id, order_no,
  arg_max(event_type, seq) FILTER (WHERE event_type IS NOT NULL) AS close_type,
  arg_max(ts, seq) FILTER (WHERE ts IS NOT NULL) AS close_ts,
  arg_max(price, seq) FILTER (WHERE price IS NOT NULL) AS close_price,
  arg_max(profit, seq) FILTER (WHERE profit IS NOT NULL) AS profit,
  arg_max(balance, seq) FILTER (WHERE balance IS NOT NULL) AS balance
FROM ev GROUP BY run_id, order_no
