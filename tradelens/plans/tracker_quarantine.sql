-- Steps with NULL pl, exact repeats, or two distinct non-NULL values.
WITH s AS (
  SELECT path, orderno, shift, count(*) AS n_rows, count(DISTINCT pl) AS n_values,
    bool_or(pl IS NULL) AS has_null,
    count(*) > count(DISTINCT (time, pl)) AS has_repeat
  FROM tracker_log GROUP BY path, orderno, shift
)
SELECT path, orderno, shift, 'null_pl' AS rule, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_values AS BIGINT) AS n_values FROM s WHERE has_null
UNION ALL SELECT path, orderno, shift, 'repeat', n_rows, n_values FROM s WHERE has_repeat
UNION ALL SELECT path, orderno, shift, 'conflict', n_rows, n_values FROM s WHERE n_values >= 2
