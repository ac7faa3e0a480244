-- Means are summed exactly in units of 1e-6 pip. Ratio of mean MFE to mean MAE per run, entry_hour and shift.
WITH entries AS (
  SELECT path, orderno, make_timestamp(min(time) * 1000000) AS entry_ts FROM tracker_log GROUP BY path, orderno
),
ent AS (SELECT path, orderno, entry_ts, CAST(year(entry_ts) AS INTEGER) AS entry_year, CAST(hour(entry_ts) AS INTEGER) AS entry_hour FROM entries),
steps AS (SELECT DISTINCT path, orderno, shift FROM tracker_log),
exc AS (
  SELECT s.path, s.orderno, s.shift, max(t.pl) AS mfe, min(t.pl) AS mae
  FROM steps s JOIN tracker_log t ON t.path = s.path AND t.orderno = s.orderno AND t.shift <= s.shift
  GROUP BY s.path, s.orderno, s.shift
)
SELECT x.path, e.entry_hour, x.shift, (sum(round(x.mfe * 1e6)::BIGINT) / count(x.mfe) / 1e6) AS mean_mfe, (sum(round(x.mae * 1e6)::BIGINT) / count(x.mae) / 1e6) AS mean_mae,
  CASE WHEN (sum(round(x.mae * 1e6)::BIGINT) / count(x.mae) / 1e6) = 0 THEN NULL ELSE abs((sum(round(x.mfe * 1e6)::BIGINT) / count(x.mfe) / 1e6) / (sum(round(x.mae * 1e6)::BIGINT) / count(x.mae) / 1e6)) END AS edge_ratio
FROM exc x JOIN ent e USING (path, orderno)
GROUP BY x.path, e.entry_hour, x.shift
