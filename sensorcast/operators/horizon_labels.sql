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
static AS (
  SELECT row_number() OVER () - 1 AS node_id, speed_limit, length, num_segments, region_id FROM node_static
),
seq AS (
  SELECT r.node_id, CAST(epoch(r.timestamp) AS BIGINT) AS ts_long, r.speed, r.volume,
         lag(r.speed, 1) OVER w AS lag1_speed,
         lag(r.speed, 6) OVER w AS lag6_speed,
         CASE WHEN count(r.speed) OVER w12 = 12 THEN avg(r.speed) OVER w12 END AS rolling_mean_1h_speed,
         st.speed_limit, st.length, st.num_segments, st.region_id,
         CAST(hour(timezone('UTC', r.timestamp)) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(timezone('UTC', r.timestamp)) + 1 AS INTEGER) AS day_of_week,
         row_number() OVER w AS rn
  FROM readings r JOIN static st ON r.node_id = st.node_id
  WINDOW w AS (PARTITION BY r.node_id ORDER BY r.timestamp),
         w12 AS (PARTITION BY r.node_id ORDER BY r.timestamp ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
),
features AS (
  SELECT node_id, ts_long, speed, volume, lag1_speed, lag6_speed, rolling_mean_1h_speed,
         speed_limit, length, num_segments, region_id, hour_of_day, day_of_week
  FROM seq WHERE rn > 12
)
SELECT f.node_id, f.ts_long, g.speed AS label
FROM features f JOIN features g ON g.node_id = f.node_id AND g.ts_long = f.ts_long + 300
