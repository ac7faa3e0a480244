-- Manifest rows with the distinct output paths that carry the same keys.
WITH wspec AS (
  SELECT spec_name, ea, window_months AS m,
         CAST(strptime(date_from, '%Y.%m.%d') AS DATE) AS d0, CAST(strptime(date_to, '%Y.%m.%d') AS DATE) AS d1
  FROM run_specs WHERE kind = 'optimization' AND window_months IS NOT NULL
),
windows AS (
  SELECT spec_name, ea, CAST(k + 1 AS INTEGER) AS window_no,
         CAST(d0 + CAST(k * (30 * m + 1) AS INTEGER) AS DATE) AS date_from,
         CAST(d0 + CAST(k * (30 * m + 1) + 30 * m AS INTEGER) AS DATE) AS date_to
  FROM wspec, range(0, 100000) r(k)
  WHERE d0 <= d1 AND d0 + CAST(k * (30 * m + 1) AS INTEGER) <= d1
),
pairs AS (
  SELECT DISTINCT s.spec_name, s.kind, s.ea, s.model, s.window_months, sym.symbol, tf.timeframe,
         CAST(strptime(s.date_from, '%Y.%m.%d') AS DATE) AS d0, CAST(strptime(s.date_to, '%Y.%m.%d') AS DATE) AS d1
  FROM run_specs s, unnest(s.symbols) sym(symbol), unnest(s.timeframes) tf(timeframe)
),
manifest AS (
  SELECT p.spec_name, p.kind, p.ea, p.model, p.symbol, p.timeframe, w.window_no, w.date_from, w.date_to
  FROM pairs p JOIN windows w USING (spec_name) WHERE p.kind = 'optimization' AND p.window_months IS NOT NULL
  UNION ALL
  SELECT spec_name, kind, ea, model, symbol, timeframe, CAST(NULL AS INTEGER), d0, d1
  FROM pairs WHERE NOT (kind = 'optimization' AND window_months IS NOT NULL) AND (kind <> 'optimization' OR d0 <= d1)
),
paths AS (
  SELECT path FROM report_files UNION SELECT run_id FROM order_events UNION SELECT report_path FROM opt_passes UNION SELECT path FROM tracker_log
),
keyed AS (
  SELECT path,
    CASE WHEN regexp_matches(path, '^.*/BKT_([^/\-]+)/RESULT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$') THEN 'backtest'
         WHEN regexp_matches(path, '^.*/OPT_([^/\-]+)/RESULT-OPT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$') THEN 'optimization'
         WHEN regexp_matches(path, '^.*/VLD_([^/\-]+)/TRACK-([A-Z]{6})-([A-Z]+[0-9]+)\.csv$') THEN 'validation' END AS kind,
    coalesce(nullif(regexp_extract(path, '^.*/BKT_([^/\-]+)/RESULT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 1), ''),
             nullif(regexp_extract(path, '^.*/OPT_([^/\-]+)/RESULT-OPT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 1), ''),
             nullif(regexp_extract(path, '^.*/VLD_([^/\-]+)/TRACK-([A-Z]{6})-([A-Z]+[0-9]+)\.csv$', 1), '')) AS ea,
    coalesce(nullif(regexp_extract(path, '^.*/BKT_([^/\-]+)/RESULT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 2), ''),
             nullif(regexp_extract(path, '^.*/OPT_([^/\-]+)/RESULT-OPT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 2), ''),
             nullif(regexp_extract(path, '^.*/VLD_([^/\-]+)/TRACK-([A-Z]{6})-([A-Z]+[0-9]+)\.csv$', 2), '')) AS symbol,
    coalesce(nullif(regexp_extract(path, '^.*/BKT_([^/\-]+)/RESULT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 4), ''),
             nullif(regexp_extract(path, '^.*/OPT_([^/\-]+)/RESULT-OPT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 4), ''),
             nullif(regexp_extract(path, '^.*/VLD_([^/\-]+)/TRACK-([A-Z]{6})-([A-Z]+[0-9]+)\.csv$', 3), '')) AS timeframe,
    try_strptime(coalesce(nullif(regexp_extract(path, '^.*/BKT_([^/\-]+)/RESULT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 3), ''),
             nullif(regexp_extract(path, '^.*/OPT_([^/\-]+)/RESULT-OPT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 3), '')), '%Y%m%d')::DATE AS date_to
  FROM paths
)
SELECT m.spec_name, m.kind, m.ea, m.symbol, m.timeframe, m.date_to, CAST(count(DISTINCT k.path) AS BIGINT) AS n_files,
  CASE WHEN count(DISTINCT k.path) >= 1 THEN 'present' ELSE 'missing' END AS status
FROM manifest m LEFT JOIN keyed k ON k.kind = m.kind AND k.ea = m.ea AND k.symbol = m.symbol AND k.timeframe = m.timeframe
  AND (m.kind = 'validation' OR k.date_to = m.date_to)
GROUP BY m.spec_name, m.kind, m.ea, m.symbol, m.timeframe, m.date_to
