WITH RECURSIVE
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
),
train AS (
  SELECT CAST(h.h AS INTEGER) AS horizon, [CAST(f.speed AS DOUBLE), CAST(f.volume AS DOUBLE), CAST(f.lag1_speed AS DOUBLE), CAST(f.lag6_speed AS DOUBLE), CAST(f.rolling_mean_1h_speed AS DOUBLE), CAST(f.speed_limit AS DOUBLE), CAST(f.length AS DOUBLE), CAST(f.num_segments AS DOUBLE), CAST(f.region_id AS DOUBLE), CAST(f.hour_of_day AS DOUBLE), CAST(f.day_of_week AS DOUBLE), g.speed] AS v
  FROM features f CROSS JOIN range(1, 7) h(h)
  JOIN features g ON g.node_id = f.node_id AND g.ts_long = f.ts_long + 300 * h.h
  WHERE g.speed IS NOT NULL AND f.speed IS NOT NULL AND f.volume IS NOT NULL AND f.lag1_speed IS NOT NULL AND f.lag6_speed IS NOT NULL AND f.rolling_mean_1h_speed IS NOT NULL AND f.speed_limit IS NOT NULL AND f.length IS NOT NULL AND f.num_segments IS NOT NULL AND f.region_id IS NOT NULL AND f.hour_of_day IS NOT NULL AND f.day_of_week IS NOT NULL AND CAST(('0x' || substr(md5('42:' || CAST(f.node_id AS VARCHAR) || ':' || CAST(f.ts_long AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80
),
cells AS (
  SELECT horizon, i.i AS i, j.j AS j, covar_pop(v[i.i], v[j.j]) AS c
  FROM train, range(1, 12) i(i), range(1, 13) j(j)
  GROUP BY horizon, i.i, j.j
),
moments AS (
  SELECT horizon, stddev_pop(v[12]) AS sd_label, avg(v[12]) AS mean_label
  FROM train GROUP BY horizon
),
means AS (
  SELECT horizon, list(m ORDER BY k) AS mean_x
  FROM (SELECT horizon, k.k AS k, avg(v[k.k]) AS m FROM train, range(1, 12) k(k) GROUP BY horizon, k.k)
  GROUP BY horizon
),
systems AS (
  SELECT c.horizon, list(CASE WHEN c.i = c.j THEN c.c * (1 + 0.1 / m.sd_label) ELSE c.c END ORDER BY c.i, c.j) AS a
  FROM cells c JOIN moments m ON c.horizon = m.horizon
  GROUP BY c.horizon
),
elimination AS (
  SELECT horizon, 0 AS k, a FROM systems
  UNION ALL
  SELECT horizon, k + 1,
         [CASE WHEN idx // 12 = k THEN a[idx + 1] / a[k * 12 + k + 1]
               ELSE a[idx + 1] - a[(idx // 12) * 12 + k + 1] * a[k * 12 + (idx % 12) + 1] / a[k * 12 + k + 1] END
          FOR idx IN range(132)]
  FROM elimination WHERE k < 11
),
weights AS (
  SELECT e.horizon, [e.a[r * 12 + 12] FOR r IN range(11)] AS w, mo.mean_label, me.mean_x
  FROM elimination e JOIN moments mo ON e.horizon = mo.horizon JOIN means me ON e.horizon = me.horizon
  WHERE e.k = 11
),
models AS (
  SELECT horizon, w, mean_label - list_sum([mean_x[q] * w[q] FOR q IN range(1, 12)]) AS intercept FROM weights
)
SELECT horizon, feature, weight FROM (
  SELECT horizon, unnest(['speed', 'volume', 'lag1_speed', 'lag6_speed', 'rolling_mean_1h_speed', 'speed_limit', 'length', 'num_segments', 'region_id', 'hour_of_day', 'day_of_week']) AS feature, unnest(w) AS weight FROM models
  UNION ALL
  SELECT horizon, 'intercept', intercept FROM models
)
