-- Dense order x shift grid over each run's shift range.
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
dom AS (SELECT path, min(shift) AS lo, max(shift) AS hi FROM tracker_log GROUP BY path),
grid AS (SELECT e.path, e.orderno, CAST(g.s AS INTEGER) AS shift, e.entry_year, e.entry_hour
         FROM ent e JOIN dom d USING (path), range(d.lo, d.hi + 1) g(s))
SELECT g.path, g.orderno, g.shift, g.entry_year, g.entry_hour, x.mfe, x.mae
FROM grid g LEFT JOIN exc x USING (path, orderno, shift)
