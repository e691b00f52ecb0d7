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
  SELECT measure, node_id, slot, value, arrival, partition, "offset" FROM slotted
  QUALIFY row_number() OVER (PARTITION BY measure, node_id, slot ORDER BY arrival, partition, "offset") = 1
),
first_pairs AS (
  SELECT s.node_id, s.slot, s.partition AS s_p, s."offset" AS s_o, v.partition AS v_p, v."offset" AS v_o,
         greatest(struct_pack(a := s.arrival, r := 0, p := s.partition, o := s."offset"),
                  struct_pack(a := v.arrival, r := 1, p := v.partition, o := v."offset")) AS avail
  FROM firsts s JOIN firsts v ON s.node_id = v.node_id AND s.slot = v.slot
  WHERE s.measure = 'speed' AND v.measure = 'volume'
),
ranked AS (
  SELECT *, max(slot) OVER (PARTITION BY node_id ORDER BY avail ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_slot
  FROM first_pairs
),
info AS (
  SELECT *, min(CASE WHEN taken THEN avail END)
              OVER (PARTITION BY node_id ORDER BY avail ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_taken
  FROM (SELECT *, prior_slot IS NULL OR slot > prior_slot AS taken FROM ranked)
),
pairs AS (
  SELECT s.node_id, s.slot, s.value AS speed, v.value AS volume,
         s.partition AS sp, s."offset" AS so, v.partition AS vp, v."offset" AS vo,
         greatest(struct_pack(a := s.arrival, r := 0, p := s.partition, o := s."offset"),
                  struct_pack(a := v.arrival, r := 1, p := v.partition, o := v."offset")) AS avail
  FROM slotted s JOIN slotted v ON s.node_id = v.node_id AND s.slot = v.slot
  WHERE s.measure = 'speed' AND v.measure = 'volume'
)
SELECT p.node_id, to_timestamp(p.slot) AS event_ts, p.speed, p.volume,
       CASE WHEN i.taken AND (i.next_taken IS NULL OR p.avail < i.next_taken) THEN 'repeat' ELSE 'late' END AS reason
FROM pairs p JOIN info i ON p.node_id = i.node_id AND p.slot = i.slot
WHERE NOT (i.taken AND p.sp = i.s_p AND p.so = i.s_o AND p.vp = i.v_p AND p.vo = i.v_o)
