-- One trade per order: open leg inner join close leg left join modify counts, NULL money as 0.
WITH ev AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM order_events),
open_leg AS (
  SELECT run_id, order_no, event_type AS open_type, lots, ts AS open_ts, price AS open_price, sl, tp
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, order_no ORDER BY seq) AS rn FROM ev) WHERE rn = 1
),
close_leg AS (
  SELECT run_id, order_no,
    arg_max(event_type, seq) FILTER (WHERE event_type IS NOT NULL) AS close_type,
    arg_max(ts, seq) FILTER (WHERE ts IS NOT NULL) AS close_ts,
    arg_max(price, seq) FILTER (WHERE price IS NOT NULL) AS close_price,
    arg_max(profit, seq) FILTER (WHERE profit IS NOT NULL) AS profit,
    arg_max(balance, seq) FILTER (WHERE balance IS NOT NULL) AS balance
  FROM ev GROUP BY run_id, order_no
),
mods AS (
  SELECT run_id, order_no, count(*) AS n_modify FROM ev WHERE event_type = 'modify' GROUP BY run_id, order_no
),
trades AS (
  SELECT o.run_id, o.order_no, o.open_type, o.lots, o.open_ts, o.open_price, o.sl, o.tp,
         c.close_type, c.close_ts, c.close_price, coalesce(c.profit, 0.0) AS profit,
         coalesce(c.balance, 0.0) AS balance, CAST(coalesce(m.n_modify, 0) AS BIGINT) AS n_modify
  FROM open_leg o JOIN close_leg c USING (run_id, order_no) LEFT JOIN mods m USING (run_id, order_no)
)
SELECT * FROM trades
