-- Ten measures per strategy, symbol, timeframe and close month over all matching backtest runs.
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
keyed AS (
  SELECT regexp_extract(run_id, '^.*/BKT_([^/\-]+)/RESULT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 1) AS ea,
         regexp_extract(run_id, '^.*/BKT_([^/\-]+)/RESULT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 2) AS symbol,
         regexp_extract(run_id, '^.*/BKT_([^/\-]+)/RESULT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 4) AS timeframe,
         *
  FROM enriched WHERE regexp_matches(run_id, '^.*/BKT_([^/\-]+)/RESULT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$')
)
SELECT ea, symbol, timeframe, close_month,
  CAST(count(*) AS BIGINT) AS n_orders, CAST(sum(filled) AS BIGINT) AS n_filled,
  CAST(count(*) FILTER (WHERE win = 1) AS BIGINT) AS n_wins,
  CAST(count(*) FILTER (WHERE win = 0) AS BIGINT) AS n_losses,
  CASE WHEN count(win) = 0 THEN NULL ELSE (count(*) FILTER (WHERE win = 1)) / count(win) END AS win_rate,
  coalesce(sum(pips), 0.0) AS total_pips,
  coalesce(avg(pips) FILTER (WHERE win = 1), 0.0) AS avg_win_pips,
  coalesce(avg(pips) FILTER (WHERE win = 0), 0.0) AS avg_loss_pips,
  max(holding_s / 3600.0) AS max_hold_h, min(holding_s / 3600.0) AS min_hold_h
FROM keyed GROUP BY ea, symbol, timeframe, close_month
