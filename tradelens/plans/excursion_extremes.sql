-- Best and worst pl per order, the first shift reaching each, last shift and row count.
WITH o AS (SELECT path, orderno, max(pl) AS final_mfe, min(pl) AS final_mae, max(shift) AS last_shift, count(*) AS n_rows FROM tracker_log GROUP BY path, orderno)
SELECT o.path, o.orderno, o.final_mfe,
  (SELECT min(t.shift) FROM tracker_log t WHERE t.path = o.path AND t.orderno = o.orderno AND t.pl = o.final_mfe) AS shift_mfe,
  o.final_mae,
  (SELECT min(t.shift) FROM tracker_log t WHERE t.path = o.path AND t.orderno = o.orderno AND t.pl = o.final_mae) AS shift_mae,
  o.last_shift, CAST(o.n_rows AS BIGINT) AS n_rows
FROM o
