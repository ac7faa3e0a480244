-- Per run: distinct entry years and hours, shift range, order and row counts.
WITH entries AS (
  SELECT path, orderno, make_timestamp(min(time) * 1000000) AS entry_ts FROM tracker_log GROUP BY path, orderno
),
ent AS (SELECT path, orderno, entry_ts, CAST(year(entry_ts) AS INTEGER) AS entry_year, CAST(hour(entry_ts) AS INTEGER) AS entry_hour FROM entries),
r AS (SELECT path, min(shift) AS min_shift, max(shift) AS max_shift, count(*) AS n_rows FROM tracker_log GROUP BY path),
c AS (SELECT path, list_sort(list(DISTINCT entry_year)) AS years, list_sort(list(DISTINCT entry_hour)) AS hours, count(*) AS n_orders FROM ent GROUP BY path)
SELECT c.path, years, hours, min_shift, max_shift, CAST(n_orders AS BIGINT) AS n_orders, CAST(n_rows AS BIGINT) AS n_rows
FROM c JOIN r USING (path)
