WITH calls AS (SELECT * FROM {{parsed_calls}}), offered AS (
    SELECT
        *,
        athlete_id IN (SELECT athlete_id FROM calls WHERE object_type = 'athlete' AND authorized = 'false') AS revoked
    FROM (
        SELECT athlete_id, id, false AS is_staged, '' AS file_name FROM activities
        UNION ALL SELECT athlete_id, id, true, file_name FROM staged_activities
    )
), judged AS (
    SELECT
        *,
        revoked OR EXISTS (
            SELECT 1 FROM calls
            WHERE object_type = 'activity' AND aspect_type = 'delete'
                AND calls.athlete_id = offered.athlete_id AND object_id = id
        ) AS is_barred
    FROM offered
), decided AS (
    SELECT *, NOT is_barred AND rank() OVER (PARTITION BY id, is_barred ORDER BY is_staged, file_name) = 1 AS is_kept
    FROM judged
)
SELECT
    athlete_id, revoked,
    count(*) FILTER (is_barred AND NOT is_staged) AS rows_removed,
    count(*) FILTER (is_barred AND is_staged) AS rows_blocked,
    count(*) FILTER (NOT is_barred AND NOT is_kept) AS rows_skipped,
    count(*) FILTER (is_kept AND is_staged) AS rows_appended,
    count(*) FILTER (is_kept) AS rows_after
FROM decided
GROUP BY athlete_id, revoked
