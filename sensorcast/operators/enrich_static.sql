WITH
speed_steps AS (SELECT * FROM speed_wide),
volume_steps AS (SELECT * FROM volume_wide),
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
)
SELECT r.node_id, r.timestamp AS event_ts, r.speed, r.volume, st.speed_limit, st.length, st.num_segments, st.region_id,
       CAST(hour(timezone('UTC', r.timestamp)) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(timezone('UTC', r.timestamp)) + 1 AS INTEGER) AS day_of_week
FROM readings r JOIN static st ON r.node_id = st.node_id
