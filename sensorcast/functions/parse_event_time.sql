WITH
msgs AS (
  SELECT topic, partition, "offset", timestamp AS arrival, try(decode(value)) AS txt FROM speed_msgs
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
typed_unused AS (
  SELECT topic, partition, "offset", arrival, json_ok,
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
)
SELECT DISTINCT f.ts_text, t.event_ts
FROM fields f JOIN typed_unused t ON f.partition = t.partition AND f."offset" = t."offset"
WHERE f.json_ok AND f.ts_text IS NOT NULL
