-- Distinct symbol x timeframe per spec; optimization specs with a window length by window.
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
)
SELECT * FROM manifest
