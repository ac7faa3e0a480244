-- Distribution of pl per run, entry hour and shift.
WITH entries AS (
  SELECT path, orderno, make_timestamp(min(time) * 1000000) AS entry_ts FROM tracker_log GROUP BY path, orderno
),
ent AS (SELECT path, orderno, entry_ts, CAST(year(entry_ts) AS INTEGER) AS entry_year, CAST(hour(entry_ts) AS INTEGER) AS entry_hour FROM entries)
SELECT t.path, e.entry_hour, t.shift, CAST(count(pl) AS BIGINT) AS n, avg(pl) AS mean, stddev_samp(pl) AS std, min(pl) AS min,
  quantile_cont(pl, 0.25) AS p25, quantile_cont(pl, 0.5) AS p50, quantile_cont(pl, 0.75) AS p75, max(pl) AS max FROM tracker_log t JOIN ent e USING (path, orderno) GROUP BY t.path, e.entry_hour, t.shift
