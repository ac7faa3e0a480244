-- Means are summed exactly in units of 1e-6 pip. Per cohort: order count, the run's first shift and the ratio at every shift of the run.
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
),
er AS (SELECT *, CASE WHEN mean_mae = 0 THEN NULL ELSE abs(mean_mfe / mean_mae) END AS edge_ratio FROM u),
sizes AS (
  SELECT path, 'year_hour' AS grouping, entry_year, entry_hour, count(*) AS n_orders FROM ent GROUP BY path, entry_year, entry_hour
  UNION ALL SELECT path, 'year', entry_year, CAST(NULL AS INTEGER), count(*) FROM ent GROUP BY path, entry_year
  UNION ALL SELECT path, 'hour', CAST(NULL AS INTEGER), entry_hour, count(*) FROM ent GROUP BY path, entry_hour
),
dom AS (SELECT path, min(shift) AS lo, max(shift) AS hi FROM tracker_log GROUP BY path),
cells AS (
  SELECT s.path, s.grouping, s.entry_year, s.entry_hour, s.n_orders, d.lo, g.k AS shift
  FROM sizes s JOIN dom d USING (path), range(d.lo, d.hi + 1) g(k)
)
SELECT c.path, c.grouping, c.entry_year, c.entry_hour, CAST(c.n_orders AS BIGINT) AS n_orders, CAST(c.lo AS INTEGER) AS min_shift,
  list(er.edge_ratio ORDER BY c.shift) AS ratios
FROM cells c LEFT JOIN er ON er.path = c.path AND er.grouping = c.grouping
  AND er.entry_year IS NOT DISTINCT FROM c.entry_year AND er.entry_hour IS NOT DISTINCT FROM c.entry_hour AND er.shift = c.shift
GROUP BY c.path, c.grouping, c.entry_year, c.entry_hour, c.n_orders, c.lo
