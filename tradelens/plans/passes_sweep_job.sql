-- Parameter-set stability and ranges per sweep over extracted passes of usable reports.
WITH p AS (SELECT DISTINCT ON (report_path, pass_no) * FROM opt_passes),
bad AS (
  SELECT DISTINCT report_path FROM p
  WHERE params_text IS NULL OR profit IS NULL OR n_trades IS NULL OR profit_factor IS NULL
     OR expected_payoff IS NULL OR dd_amount IS NULL OR dd_pct IS NULL
),
usable AS (SELECT * FROM p WHERE report_path NOT IN (SELECT report_path FROM bad)),
sl AS (
  SELECT regexp_extract(path, '^(.*/)?([^/]+)\.set$', 2) AS ea, line_no,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\s+|\s+$', '', 'g') AS clean
  FROM param_files WHERE regexp_matches(path, '^(.*/)?([^/]+)\.set$')
),
swept AS (
  SELECT ea, regexp_extract(clean, '^([^,]+),F=1$', 1) AS param, min(line_no) AS position
  FROM sl WHERE regexp_matches(clean, '^([^,]+),F=1$') GROUP BY ALL
),
keyed AS (
  SELECT u.*,
    regexp_extract(report_path, '^.*/OPT_([^/\-]+)/RESULT-OPT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 1) AS ea,
    regexp_extract(report_path, '^.*/OPT_([^/\-]+)/RESULT-OPT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 2) AS symbol,
    regexp_extract(report_path, '^.*/OPT_([^/\-]+)/RESULT-OPT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$', 4) AS timeframe
  FROM usable u WHERE regexp_matches(report_path, '^.*/OPT_([^/\-]+)/RESULT-OPT-([A-Z]{6})-([0-9]{8})-([A-Z]+[0-9]+)\.html$')
),
seg AS (SELECT report_path, pass_no, unnest(string_split(params_text, '; ')) AS s FROM keyed),
kv AS (
  SELECT report_path, pass_no, split_part(s, '=', 1) AS name, substr(s, strpos(s, '=') + 1) AS value
  FROM seg WHERE s <> '' AND strpos(s, '=') > 0
),
dups AS (SELECT DISTINCT report_path, pass_no FROM kv GROUP BY report_path, pass_no, name HAVING count(*) > 1),
vals AS (
  SELECT k.report_path, k.pass_no, k.ea, s.param, s.position,
    CASE WHEN d.report_path IS NULL AND regexp_matches(trim(kv.value), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(kv.value) AS DOUBLE) END AS value
  FROM keyed k JOIN swept s ON s.ea = k.ea
  LEFT JOIN kv ON kv.report_path = k.report_path AND kv.pass_no = k.pass_no AND kv.name = s.param
  LEFT JOIN dups d ON d.report_path = k.report_path AND d.pass_no = k.pass_no
),
sets AS (
  SELECT report_path, pass_no, list({'name': param, 'value': value} ORDER BY position) AS params,
         bool_and(value IS NOT NULL) AS complete
  FROM vals GROUP BY report_path, pass_no
),
sp AS (SELECT k.*, s.params FROM keyed k JOIN sets s USING (report_path, pass_no) WHERE s.complete),
agg AS (
  SELECT ea, symbol, timeframe, params, CAST(count(*) AS BIGINT) AS cnt, sum(profit) AS profit_sum,
    CASE WHEN count(*) < 2 OR stddev_samp(profit) = 0 THEN NULL ELSE avg(profit) / stddev_samp(profit) END AS sharpe,
    min(profit) AS profit_min, avg(profit) AS profit_mean, max(profit) AS profit_max,
    min(n_trades) AS n_trades_min, avg(n_trades) AS n_trades_mean, max(n_trades) AS n_trades_max,
    min(profit_factor) AS profit_factor_min, avg(profit_factor) AS profit_factor_mean, max(profit_factor) AS profit_factor_max,
    min(expected_payoff) AS expected_payoff_min, avg(expected_payoff) AS expected_payoff_mean, max(expected_payoff) AS expected_payoff_max
  FROM sp GROUP BY ea, symbol, timeframe, params
)
SELECT ea, symbol, timeframe,
  CAST(row_number() OVER (PARTITION BY ea, symbol, timeframe ORDER BY params) - 1 AS BIGINT) AS idx,
  params, cnt, profit_sum, sharpe, profit_min, profit_mean, profit_max, n_trades_min, n_trades_mean, n_trades_max,
  profit_factor_min, profit_factor_mean, profit_factor_max, expected_payoff_min, expected_payoff_mean, expected_payoff_max
FROM agg
