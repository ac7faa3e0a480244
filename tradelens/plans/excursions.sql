-- Running extremes by a self-join on shift <= this shift.
WITH steps AS (SELECT DISTINCT path, orderno, shift FROM tracker_log),
exc AS (
  SELECT s.path, s.orderno, s.shift, max(t.pl) AS mfe, min(t.pl) AS mae
  FROM steps s JOIN tracker_log t ON t.path = s.path AND t.orderno = s.orderno AND t.shift <= s.shift
  GROUP BY s.path, s.orderno, s.shift
)
SELECT path, orderno, shift, mfe, mae FROM exc
