-- Earliest time of every order, with its UTC year and hour.
WITH entries AS (
  SELECT path, orderno, make_timestamp(min(time) * 1000000) AS entry_ts FROM tracker_log GROUP BY path, orderno
),
ent AS (SELECT path, orderno, entry_ts, CAST(year(entry_ts) AS INTEGER) AS entry_year, CAST(hour(entry_ts) AS INTEGER) AS entry_hour FROM entries)
SELECT path, orderno, entry_ts, entry_year, entry_hour FROM ent
