WITH
speed_steps AS (SELECT DISTINCT * FROM speed_wide),
volume_steps AS (SELECT DISTINCT * FROM volume_wide),
speed_cells AS (SELECT * FROM speed_steps UNPIVOT INCLUDE NULLS (speed FOR col IN (COLUMNS(* EXCLUDE (timestamp))))),
volume_cells AS (SELECT * FROM volume_steps UNPIVOT INCLUDE NULLS (volume FOR col IN (COLUMNS(* EXCLUDE (timestamp))))),
nodes AS (SELECT DISTINCT CAST(substr(col, 6) AS BIGINT) AS node_id FROM speed_cells),
readings AS (
  SELECT CAST(substr(s.col, 6) AS BIGINT) AS node_id, s.timestamp,
         CASE WHEN isnan(s.speed) THEN NULL ELSE s.speed END AS speed,
         CASE WHEN isnan(v.volume) THEN NULL ELSE v.volume END AS volume
  FROM speed_cells s JOIN volume_cells v ON s.timestamp = v.timestamp AND s.col = v.col
),
stats AS (
  SELECT node_id, count(*) AS n_readings, count(*) - count(speed) AS n_null_speed,
         count(*) - count(volume) AS n_null_volume, min(timestamp) AS first_ts, max(timestamp) AS last_ts
  FROM readings GROUP BY node_id
),
static_count AS (SELECT count(*) AS n FROM node_static)
SELECT n.node_id,
       CAST(coalesce(s.n_readings, 0) AS BIGINT) AS n_readings,
       CAST(coalesce(s.n_null_speed, 0) AS BIGINT) AS n_null_speed,
       CAST(coalesce(s.n_null_volume, 0) AS BIGINT) AS n_null_volume,
       s.first_ts, s.last_ts,
       n.node_id < c.n AS has_static,
       CAST(CASE WHEN n.node_id < c.n THEN greatest(coalesce(s.n_readings, 0) - 12, 0) ELSE 0 END AS BIGINT) AS n_feature_rows
FROM nodes n LEFT JOIN stats s ON n.node_id = s.node_id CROSS JOIN static_count c
