-- Earnings per run under each pair of stop-loss and profit target.
WITH pairs AS (
  SELECT s::INT AS stop_pips, t::INT AS target_pips
  FROM unnest([0, 10, 20, 40]) a(s), unnest([0, 10, 20, 40, 80]) b(t)
), hits AS (
  SELECT l.path, l.orderno, stop_pips, target_pips,
         min(shift) FILTER (stop_pips > 0 AND pl <= -stop_pips) AS stopped,
         min(shift) FILTER (target_pips > 0 AND pl >= target_pips) AS reached,
         max(shift) AS last_shift
  FROM tracker_log l, pairs WHERE pl IS NOT NULL
  GROUP BY ALL
), lasts AS (
  SELECT path, orderno, shift, min(pl) AS pl FROM tracker_log WHERE pl IS NOT NULL GROUP BY ALL
), earned AS (
  SELECT h.path, stop_pips, target_pips, coalesce(least(stopped, reached), last_shift) AS left_at,
         CASE WHEN stopped <= coalesce(reached, stopped) THEN -stop_pips
              WHEN reached IS NOT NULL THEN target_pips ELSE lasts.pl END AS pips
  FROM hits h JOIN lasts ON h.path = lasts.path AND h.orderno = lasts.orderno AND h.last_shift = lasts.shift
)
SELECT r.path, p.stop_pips, p.target_pips, count(e.path) AS n_orders, avg(pips) AS mean_pips,
       avg(CASE WHEN pips > 0 THEN 1.0 WHEN pips <= 0 THEN 0.0 END) AS win_share, avg(left_at) AS mean_shift
FROM (SELECT DISTINCT path FROM tracker_log) r CROSS JOIN pairs p
LEFT JOIN earned e ON e.path = r.path AND e.stop_pips = p.stop_pips AND e.target_pips = p.target_pips
GROUP BY ALL
