SELECT 'speed_wide' AS table_name, timestamp, count(*) AS copies, count(DISTINCT speed_wide) = 1 AS identical
FROM speed_wide GROUP BY timestamp HAVING count(*) >= 2
UNION ALL
SELECT 'volume_wide' AS table_name, timestamp, count(*) AS copies, count(DISTINCT volume_wide) = 1 AS identical
FROM volume_wide GROUP BY timestamp HAVING count(*) >= 2
