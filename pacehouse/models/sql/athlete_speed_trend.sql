WITH points AS (
    SELECT
        *,
        (epoch_us(start_datetime) - min(epoch_us(start_datetime)) OVER (PARTITION BY athlete_id)) / 86400e6 AS days
    FROM activities
    WHERE start_datetime IS NOT NULL AND average_speed > 0
)
SELECT
    athlete_id,
    count(*) AS runs,
    min(start_datetime) AS first_start,
    avg(days) AS mean_days,
    avg(average_speed) AS mean_speed,
    regr_slope(average_speed, days) AS slope_per_day
FROM points
GROUP BY athlete_id
HAVING count(DISTINCT start_datetime) > 1 AND count(DISTINCT average_speed) > 1
