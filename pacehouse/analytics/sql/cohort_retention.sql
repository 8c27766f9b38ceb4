WITH active AS (
    SELECT DISTINCT athlete_id, month, min(month) OVER (PARTITION BY athlete_id) AS cohort FROM {{dated_activities}}
), grid AS (
    SELECT
        cohort,
        unnest(generate_series(0, datediff('month', cohort, (SELECT max(month) FROM active))))::INTEGER AS months_since,
        count(DISTINCT athlete_id) AS cohort_size
    FROM active
    GROUP BY cohort
)
SELECT grid.*, count(athlete_id) AS active_athletes, active_athletes / cohort_size AS retention
FROM grid LEFT JOIN active ON active.cohort = grid.cohort AND datediff('month', active.cohort, month) = months_since
GROUP BY grid.cohort, months_since, cohort_size
