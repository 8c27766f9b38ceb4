WITH visits AS (
    SELECT DISTINCT
        athlete_id,
        floor(start_latitude * 1024) AS cell_lat,
        floor(start_longitude * 1024) AS cell_lon,
        floor(epoch_us(start_datetime) / 600e6) AS slot
    FROM {{located_activities}}
), edges AS (
    SELECT DISTINCT one.athlete_id AS a, other.athlete_id AS b
    FROM visits AS one JOIN visits AS other USING (cell_lat, cell_lon, slot)
    WHERE a != b
)
SELECT
    athlete_id,
    (SELECT count(*) FROM edges WHERE a = athlete_id) AS partners,
    coalesce(component, athlete_id) AS group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT DISTINCT athlete_id FROM activities)
LEFT JOIN {{connected_nodes}} ON node = athlete_id
