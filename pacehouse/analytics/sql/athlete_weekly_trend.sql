WITH active AS {{athlete_weeks}}, calendar AS (
    SELECT athlete_id, unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS))::DATE AS week
    FROM active
    GROUP BY athlete_id
), series AS (
    SELECT
        athlete_id, week, coalesce(runs, 0) AS runs, coalesce(km, 0) AS this_week,
        lag(this_week) OVER (PARTITION BY athlete_id ORDER BY week) AS last_week
    FROM calendar LEFT JOIN active USING (athlete_id, week)
)
SELECT
    athlete_id, week, runs,
    this_week::DOUBLE AS km,
    (this_week - last_week)::DOUBLE AS change_km,
    CASE WHEN last_week > 0 THEN change_km / last_week END AS change_ratio
FROM series
