-- Number of 'modify' events per order, over distinct (run_id, seq).
WITH ev AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM order_events)
SELECT run_id, order_no, CAST(count(*) FILTER (WHERE event_type = 'modify') AS BIGINT) AS n_modify
FROM ev GROUP BY run_id, order_no
