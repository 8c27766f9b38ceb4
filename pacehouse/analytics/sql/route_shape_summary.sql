WITH routes AS (
    SELECT
        *,
        CASE
            WHEN abs(start_latitude) <= 90 AND abs(start_longitude) <= 180
                AND (start_latitude != 0 OR start_longitude != 0)
                AND abs(end_latitude) <= 90 AND abs(end_longitude) <= 180
                AND (end_latitude != 0 OR end_longitude != 0)
            THEN 2 * 6371008.8 * asin(sqrt(least(1,
                sin(radians(end_latitude - start_latitude) / 2) ** 2
                + cos(radians(start_latitude)) * cos(radians(end_latitude))
                * sin(radians(end_longitude - start_longitude) / 2) ** 2
            )))
        END AS gap
    FROM activities
)
SELECT
    date_trunc('month', timezone('UTC', start_datetime))::DATE AS month,
    CASE WHEN gap IS NULL THEN 'unknown' WHEN gap <= 200 THEN 'loop' ELSE 'one_way' END AS shape,
    count(*) AS runs,
    avg(gap) AS mean_gap_m,
    sum(distance) AS total_distance_m
FROM routes
GROUP BY month, shape
