-- Full trade table: trades, outcome, pips, risk and R, holding, calendar, carried balance.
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
),
enriched AS (
  SELECT *,
    CAST(CASE WHEN close_type = 'delete' THEN 0 ELSE 1 END AS INTEGER) AS filled,
    CAST(CASE WHEN profit > 0 THEN 1 WHEN profit < 0 THEN 0 END AS INTEGER) AS win,
    CASE WHEN lots = 0 THEN NULL ELSE profit / (1000.0 * lots) END AS pips,
    CAST(epoch(close_ts) - epoch(open_ts) AS BIGINT) AS holding_s,
    strftime(close_ts, '%Y') AS close_year,
    strftime(close_ts, '%Y-%m') AS close_month,
    strftime(open_ts, '%H') AS open_hour,
    ['1:月', '2:火', '3:水', '4:木', '5:金', '6:土', '7:日'][isodow(open_ts)] AS open_weekday
  FROM trades
),
ff AS (
  SELECT a.run_id, a.order_no,
    CASE WHEN a.filled = 1 THEN a.balance ELSE (
      SELECT arg_max(b.balance, b.order_no) FROM enriched b
      WHERE b.run_id = a.run_id AND b.order_no < a.order_no AND b.filled = 1) END AS balance_ff
  FROM enriched a
)
SELECT e.run_id, e.order_no, open_type, lots, open_ts, open_price, sl, tp, close_type, close_ts, close_price,
  profit, ff.balance_ff AS balance, n_modify, filled, win, pips,
  abs(open_price - sl) AS risk,
  CASE WHEN open_type = 'buy' THEN close_price - open_price ELSE open_price - close_price END AS price_move,
  CASE WHEN abs(open_price - sl) = 0 THEN NULL
       ELSE (CASE WHEN open_type = 'buy' THEN close_price - open_price ELSE open_price - close_price END) / abs(open_price - sl) END AS r_multiple,
  holding_s, close_month, close_year, open_hour, open_weekday
FROM enriched e JOIN ff USING (run_id, order_no)
