WITH intervals AS (
    SELECT
        athlete_id, id, start_datetime, end_datetime,
        max(end_datetime) OVER (
            PARTITION BY athlete_id ORDER BY epoch_us(start_datetime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until
    FROM activities
    WHERE end_datetime > start_datetime
), numbered AS (
    SELECT
        *,
        count(*) FILTER (start_datetime > covered_until) OVER (PARTITION BY athlete_id ORDER BY start_datetime) AS gaps
    FROM intervals
)
SELECT
    athlete_id,
    min(start_datetime) AS session_start,
    max(end_datetime) AS session_end,
    count(*) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS active_seconds,
    sum(epoch_us(end_datetime) - epoch_us(start_datetime)) / 1e6 AS recorded_seconds
FROM numbered
GROUP BY athlete_id, gaps
