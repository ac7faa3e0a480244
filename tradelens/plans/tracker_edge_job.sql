-- Means are summed exactly in units of 1e-6 pip. Edge ratios of the three groupings in one long table.
WITH entries AS (
  SELECT path, orderno, make_timestamp(min(time) * 1000000) AS entry_ts FROM tracker_log GROUP BY path, orderno
),
ent AS (SELECT path, orderno, entry_ts, CAST(year(entry_ts) AS INTEGER) AS entry_year, CAST(hour(entry_ts) AS INTEGER) AS entry_hour FROM entries),
steps AS (SELECT DISTINCT path, orderno, shift FROM tracker_log),
exc AS (
  SELECT s.path, s.orderno, s.shift, max(t.pl) AS mfe, min(t.pl) AS mae
  FROM steps s JOIN tracker_log t ON t.path = s.path AND t.orderno = s.orderno AND t.shift <= s.shift
  GROUP BY s.path, s.orderno, s.shift
),
j AS (SELECT x.*, e.entry_year, e.entry_hour FROM exc x JOIN ent e USING (path, orderno)),
u AS (
  SELECT path, 'year_hour' AS grouping, entry_year, entry_hour, shift, (sum(round(mfe * 1e6)::BIGINT) / count(mfe) / 1e6) AS mean_mfe, (sum(round(mae * 1e6)::BIGINT) / count(mae) / 1e6) AS mean_mae FROM j GROUP BY path, entry_year, entry_hour, shift
  UNION ALL
  SELECT path, 'year', entry_year, CAST(NULL AS INTEGER), shift, (sum(round(mfe * 1e6)::BIGINT) / count(mfe) / 1e6), (sum(round(mae * 1e6)::BIGINT) / count(mae) / 1e6) FROM j GROUP BY path, entry_year, shift
  UNION ALL
  SELECT path, 'hour', CAST(NULL AS INTEGER), entry_hour, shift, (sum(round(mfe * 1e6)::BIGINT) / count(mfe) / 1e6), (sum(round(mae * 1e6)::BIGINT) / count(mae) / 1e6) FROM j GROUP BY path, entry_hour, shift
)
SELECT *, CASE WHEN mean_mae = 0 THEN NULL ELSE abs(mean_mfe / mean_mae) END AS edge_ratio FROM u
