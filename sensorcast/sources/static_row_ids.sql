SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS node_id, *
FROM node_static
