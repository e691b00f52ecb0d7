SELECT column_name,
       CASE WHEN regexp_full_match(column_name, 'node_[0-9]+') THEN TRY_CAST(substr(column_name, 6) AS BIGINT) END AS node_id,
       CAST(row_number() OVER () - 1 AS INTEGER) AS position
FROM (DESCRIBE speed_wide)
WHERE column_name <> 'timestamp'
