-- t statistic of pl against zero per run and shift.
SELECT path, shift, CAST(count(pl) AS BIGINT) AS n, avg(pl) AS mean, stddev_samp(pl) AS std,
  CASE WHEN count(pl) < 2 OR stddev_samp(pl) = 0 THEN NULL ELSE avg(pl) / (stddev_samp(pl) / sqrt(count(pl))) END AS t
FROM tracker_log GROUP BY path, shift
