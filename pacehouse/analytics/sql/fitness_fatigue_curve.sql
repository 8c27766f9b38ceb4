WITH active AS (
    SELECT athlete_id, day, sum(time) / 60 AS effort FROM {{dated_activities}} WHERE time > 0 GROUP BY athlete_id, day
), calendar AS (
    SELECT athlete_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM active
    GROUP BY athlete_id
)
SELECT
    calendar.athlete_id, calendar.day,
    sum(if(active.day = calendar.day, effort, 0)) AS minutes,
    sum(effort / 42 * pow(41 / 42, calendar.day - active.day)) AS fitness,
    sum(effort / 7 * pow(6 / 7, calendar.day - active.day)) AS fatigue
FROM calendar JOIN active ON active.athlete_id = calendar.athlete_id AND active.day <= calendar.day
GROUP BY calendar.athlete_id, calendar.day
