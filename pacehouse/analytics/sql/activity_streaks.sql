WITH numbered AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY athlete_id ORDER BY day)::INTEGER AS streak
    FROM {{dated_activities}}
)
SELECT
    athlete_id,
    min(day) AS first_day,
    max(day) AS last_day,
    count(DISTINCT day)::INTEGER AS days,
    count(DISTINCT id) AS distinct_ids,
    row_number() OVER (PARTITION BY athlete_id ORDER BY days DESC, first_day) = 1 AS is_longest
FROM numbered
GROUP BY athlete_id, streak
