-- The stored activities that have a start, with a missing distance counting as 0 km.
WITH table_rows AS (SELECT * FROM activities WHERE start_datetime IS NOT NULL)
SELECT * REPLACE (coalesce(km, 0) AS km) FROM {{rounded_rows}}
