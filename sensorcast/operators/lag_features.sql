WITH
speed_steps AS (SELECT DISTINCT * FROM speed_wide),
volume_steps AS (SELECT DISTINCT * FROM volume_wide),
speed_cells AS (SELECT * FROM speed_steps UNPIVOT INCLUDE NULLS (speed FOR col IN (COLUMNS(* EXCLUDE (timestamp))))),
volume_cells AS (SELECT * FROM volume_steps UNPIVOT INCLUDE NULLS (volume FOR col IN (COLUMNS(* EXCLUDE (timestamp))))),
readings AS (
  SELECT CAST(substr(s.col, 6) AS BIGINT) AS node_id, s.timestamp,
         CASE WHEN isnan(s.speed) THEN NULL ELSE s.speed END AS speed,
         CASE WHEN isnan(v.volume) THEN NULL ELSE v.volume END AS volume
  FROM speed_cells s JOIN volume_cells v ON s.timestamp = v.timestamp AND s.col = v.col
),
seq AS (
  SELECT node_id, CAST(epoch(timestamp) AS BIGINT) AS ts_long,
         lag(speed, 1) OVER w AS lag1_speed,
         lag(speed, 6) OVER w AS lag6_speed,
         CASE WHEN count(speed) OVER w12 = 12 THEN avg(speed) OVER w12 END AS rolling_mean_1h_speed
  FROM readings
  WINDOW w AS (PARTITION BY node_id ORDER BY timestamp),
         w12 AS (PARTITION BY node_id ORDER BY timestamp ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT node_id, ts_long, lag1_speed, lag6_speed FROM seq
