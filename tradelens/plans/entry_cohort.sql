-- Rows of orders entered in 2021 (UTC).
WITH entries AS (
  SELECT path, orderno, make_timestamp(min(time) * 1000000) AS entry_ts FROM tracker_log GROUP BY path, orderno
),
ent AS (SELECT path, orderno, entry_ts, CAST(year(entry_ts) AS INTEGER) AS entry_year, CAST(hour(entry_ts) AS INTEGER) AS entry_hour FROM entries)
SELECT t.path, t.orderno, t.shift, t.time, t.pl FROM tracker_log t
WHERE EXISTS (SELECT 1 FROM ent e WHERE e.path = t.path AND e.orderno = t.orderno AND e.entry_year = 2021)
