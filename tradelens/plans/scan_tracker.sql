-- Typed log; epoch seconds as UTC wall-clock time.
SELECT path, orderno, shift, make_timestamp(time * 1000000) AS ts, pl FROM tracker_log
