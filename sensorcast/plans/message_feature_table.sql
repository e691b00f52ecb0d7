WITH
msgs AS (
  SELECT 'speed' AS measure, topic, partition, "offset", timestamp AS arrival, try(decode(value)) AS txt FROM speed_msgs
  UNION ALL
  SELECT 'volume' AS measure, topic, partition, "offset", timestamp AS arrival, try(decode(value)) AS txt FROM volume_msgs
),
parsed AS (
  SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt) AND try(json_type(txt)) = 'OBJECT', false) AS json_ok FROM msgs
),
fields AS (
  SELECT *,
         CASE WHEN json_ok THEN try(json_extract_string(txt, '$.timestamp')) END AS ts_text,
         CASE WHEN json_ok THEN try(json_extract_string(txt, '$.node_id')) END AS node_text,
         CASE WHEN json_ok THEN try(CAST(json_extract(txt, '$.value') AS VARCHAR)) END AS value_text
  FROM parsed
),
typed AS (
  SELECT measure, topic, partition, "offset", arrival, json_ok,
         TRY_CAST(nullif(regexp_extract(node_text, '[0-9]+'), '') AS BIGINT) AS node_id,
         CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?')
              THEN try_strptime(
                     substr(ts_text, 1, 10) || ' '
                     || CASE WHEN length(ts_text) >= 19 THEN substr(ts_text, 12, 8) ELSE '00:00:00' END || '.'
                     || rpad(coalesce(nullif(regexp_extract(ts_text, '\.(\d{1,6})', 1), ''), ''), 6, '0')
                     || CASE WHEN ts_text LIKE '%Z' THEN '+00:00'
                             WHEN regexp_matches(ts_text, '[+-]\d{2}:\d{2}$') THEN right(ts_text, 6)
                             ELSE '+00:00' END,
                     '%Y-%m-%d %H:%M:%S.%f%z')
         END AS event_ts,
         CASE WHEN isnan(TRY_CAST(value_text AS DOUBLE)) THEN NULL ELSE TRY_CAST(value_text AS DOUBLE) END AS value
  FROM fields
),
slotted AS (
  SELECT measure, node_id, CAST(floor(epoch(event_ts)) AS BIGINT) - CAST(floor(epoch(event_ts)) AS BIGINT) % 300 AS slot,
         value, arrival, partition, "offset"
  FROM typed WHERE json_ok AND node_id IS NOT NULL AND event_ts IS NOT NULL
),
firsts AS (
  SELECT measure, node_id, slot, value FROM slotted
  QUALIFY row_number() OVER (PARTITION BY measure, node_id, slot ORDER BY arrival, partition, "offset") = 1
),
readings AS (
  SELECT s.node_id, s.slot, s.value AS speed, v.value AS volume
  FROM firsts s JOIN firsts v ON s.node_id = v.node_id AND s.slot = v.slot
  WHERE s.measure = 'speed' AND v.measure = 'volume'
),
static AS (
  SELECT row_number() OVER () - 1 AS node_id, speed_limit, length, num_segments, region_id FROM node_static
),
seq AS (
  SELECT r.node_id, r.slot AS ts_long, r.speed, r.volume,
         lag(r.speed, 1) OVER w AS lag1_speed,
         lag(r.speed, 6) OVER w AS lag6_speed,
         CASE WHEN count(r.speed) OVER w12 = 12 THEN avg(r.speed) OVER w12 END AS rolling_mean_1h_speed,
         st.speed_limit, st.length, st.num_segments, st.region_id,
         CAST(hour(timezone('UTC', to_timestamp(r.slot))) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(timezone('UTC', to_timestamp(r.slot))) + 1 AS INTEGER) AS day_of_week,
         row_number() OVER w AS rn
  FROM readings r JOIN static st ON r.node_id = st.node_id
  WINDOW w AS (PARTITION BY r.node_id ORDER BY r.slot),
         w12 AS (PARTITION BY r.node_id ORDER BY r.slot ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT node_id, ts_long, speed, volume, lag1_speed, lag6_speed, rolling_mean_1h_speed,
       speed_limit, length, num_segments, region_id, hour_of_day, day_of_week
FROM seq WHERE rn > 12
