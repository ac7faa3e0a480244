-- Orders per run and cohort in the three groupings.
WITH entries AS (
  SELECT path, orderno, make_timestamp(min(time) * 1000000) AS entry_ts FROM tracker_log GROUP BY path, orderno
),
ent AS (SELECT path, orderno, entry_ts, CAST(year(entry_ts) AS INTEGER) AS entry_year, CAST(hour(entry_ts) AS INTEGER) AS entry_hour FROM entries)
SELECT path, 'year_hour' AS grouping, entry_year, entry_hour, CAST(count(*) AS BIGINT) AS n_orders FROM ent GROUP BY path, entry_year, entry_hour
UNION ALL
SELECT path, 'year', entry_year, CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT) FROM ent GROUP BY path, entry_year
UNION ALL
SELECT path, 'hour', CAST(NULL AS INTEGER), entry_hour, CAST(count(*) AS BIGINT) FROM ent GROUP BY path, entry_hour
