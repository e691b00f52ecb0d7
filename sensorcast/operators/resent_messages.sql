SELECT topic, CAST(decode(key) AS VARCHAR) AS key, CAST(decode(value) AS VARCHAR) AS value,
       count(*) AS copies, min(timestamp) AS first_arrival, max(timestamp) AS last_arrival
FROM (SELECT * FROM speed_msgs UNION ALL SELECT * FROM volume_msgs)
GROUP BY topic, key, value
HAVING count(*) >= 2
