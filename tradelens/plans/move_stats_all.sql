-- Distribution of pl per run and shift, repeats counting.
SELECT path, shift, CAST(count(pl) AS BIGINT) AS n, avg(pl) AS mean, stddev_samp(pl) AS std, min(pl) AS min,
  quantile_cont(pl, 0.25) AS p25, quantile_cont(pl, 0.5) AS p50, quantile_cont(pl, 0.75) AS p75, max(pl) AS max FROM tracker_log GROUP BY path, shift
