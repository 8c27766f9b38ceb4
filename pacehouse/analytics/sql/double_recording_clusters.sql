WITH recordings AS (
    SELECT id, athlete_id, epoch_us(start_datetime) AS micros, distance::VARCHAR::DECIMAL(32, 12) AS metres
    FROM activities
    WHERE distance > 0
), edges AS (
    SELECT DISTINCT one.id AS a, other.id AS b
    FROM recordings AS one JOIN recordings AS other USING (athlete_id)
    WHERE one.id != other.id
        AND abs(one.micros - other.micros) <= 60e6
        AND 100 * abs(one.metres - other.metres) <= 3 * greatest(one.metres, other.metres)
)
SELECT node AS id, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size
FROM {{connected_nodes}}
