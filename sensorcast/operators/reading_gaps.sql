WITH
speed_steps AS (SELECT DISTINCT * FROM speed_wide),
volume_steps AS (SELECT DISTINCT * FROM volume_wide),
speed_cells AS (SELECT * FROM speed_steps UNPIVOT INCLUDE NULLS (speed FOR col IN (COLUMNS(* EXCLUDE (timestamp))))),
volume_cells AS (SELECT * FROM volume_steps UNPIVOT INCLUDE NULLS (volume FOR col IN (COLUMNS(* EXCLUDE (timestamp))))),
readings AS (
  SELECT CAST(substr(s.col, 6) AS BIGINT) AS node_id, s.timestamp
  FROM speed_cells s JOIN volume_cells v ON s.timestamp = v.timestamp AND s.col = v.col
),
steps AS (
  SELECT node_id, lag(timestamp) OVER (PARTITION BY node_id ORDER BY timestamp) AS gap_start, timestamp AS gap_end
  FROM readings
)
SELECT node_id, gap_start, gap_end,
       CAST(floor(epoch(gap_end - gap_start) / 300) - 1 AS BIGINT) AS missing_steps
FROM steps
WHERE epoch(gap_end - gap_start) > 300
