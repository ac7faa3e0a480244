-- How much of their best open profit orders kept at the close, per run and entry hour.
WITH tracked AS (
  SELECT path, orderno, max(pl) AS mfe, hour(make_timestamp(min(time) * 1000000)) AS entry_hour
  FROM tracker_log GROUP BY ALL
), closed AS (
  SELECT DISTINCT path, orderno, profit / (1000 * lots) AS pips FROM tracked_orders
  WHERE profit IS NOT NULL AND lots > 0
)
SELECT path, entry_hour::INT AS entry_hour, count(*) AS n_orders, avg(mfe) AS mean_mfe, avg(pips) AS mean_close_pips,
       avg(pips) / avg(mfe) AS efficiency
FROM tracked JOIN closed USING (path, orderno) WHERE mfe > 0 GROUP BY ALL
