WITH attempts AS (
    SELECT
        athlete_id,
        CASE
            WHEN distance >= 42195 THEN 'marathon'
            WHEN distance >= 21097.5 THEN 'half'
            WHEN distance >= 10000 THEN '10k'
            ELSE '5k'
        END AS band,
        start_datetime, id, average_speed
    FROM activities
    WHERE start_datetime IS NOT NULL AND average_speed > 0 AND distance >= 5000
    QUALIFY row_number() OVER (PARTITION BY athlete_id, band, start_datetime ORDER BY average_speed DESC, id) = 1
)
SELECT
    *,
    max(average_speed) OVER (
        PARTITION BY athlete_id, band ORDER BY start_datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_best
FROM attempts
QUALIFY average_speed > coalesce(previous_best, 0)
