SELECT DISTINCT timestamp,
       CAST(floor(epoch(timestamp)) AS BIGINT) AS ts_long,
       CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(timezone('UTC', timestamp)) + 1 AS INTEGER) AS day_of_week
FROM speed_wide
