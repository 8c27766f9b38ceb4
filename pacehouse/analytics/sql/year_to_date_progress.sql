WITH days AS {{athlete_days}}
SELECT
    athlete_id, day,
    sum(runs) OVER this_year::BIGINT AS ytd_runs,
    sum(km) OVER this_year::DOUBLE AS ytd_km,
    (
        SELECT coalesce(sum(past.km), 0) FROM days AS past
        WHERE past.athlete_id = days.athlete_id
            AND year(past.day) = year(days.day) - 1
            AND past.day <= days.day - INTERVAL 1 YEAR
    )::DOUBLE AS prior_ytd_km
FROM days
WINDOW this_year AS (PARTITION BY athlete_id, year(day) ORDER BY day)
