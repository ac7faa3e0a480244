-- Windows of 30 x m days, stepping 30 x m + 1 days while the start is not after the end date.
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
)
SELECT * FROM windows
