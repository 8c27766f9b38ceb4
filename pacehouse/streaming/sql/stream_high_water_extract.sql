-- Step n of the recursion holds each athlete's counts and mark after their first n batches.
WITH RECURSIVE records AS (
    SELECT
        athlete_id, start_datetime, end_datetime,
        dense_rank() OVER (PARTITION BY athlete_id ORDER BY fetched_at) AS batch
    FROM {{flat_records}} ANTI JOIN activities USING (id)
    WHERE missing_fields IS NULL
), progress AS (
    SELECT athlete_id, 0::BIGINT AS step, 0::BIGINT AS accepted, 0::BIGINT AS behind, mark FROM {{readable_marks}}
    UNION ALL
    SELECT
        progress.athlete_id,
        step + 1,
        accepted + count(*) FILTER (start_datetime > mark),
        behind + count(*) FILTER (start_datetime <= mark),
        greatest(mark, max(end_datetime) FILTER (start_datetime > mark))
    FROM progress JOIN records ON records.athlete_id = progress.athlete_id AND batch = step + 1
    GROUP BY progress.athlete_id, step, accepted, behind, mark
)
SELECT athlete_id, max(accepted) AS rows_accepted, max(behind) AS rows_behind, max(mark) AS final_mark
FROM progress
GROUP BY athlete_id
