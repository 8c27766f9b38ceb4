WITH files AS (
    SELECT file_name, count(*) AS all_rows, count(*) FILTER (id NOT IN (SELECT id FROM activities)) AS new_rows
    FROM staged_activities
    GROUP BY file_name
), announced AS (
    SELECT name AS file_name, count(DISTINCT event_id) AS events, min(arrived_at) AS first_notice_at
    FROM file_events
    WHERE bucket IS NOT NULL AND name IS NOT NULL
    GROUP BY name
)
SELECT
    file_name,
    CASE
        WHEN all_rows IS NULL THEN 'missing_file'
        WHEN new_rows = 0 THEN 'loaded'
        WHEN events IS NULL THEN 'unannounced'
        ELSE 'waiting'
    END AS status,
    coalesce(events, 0) AS notices,
    first_notice_at,
    coalesce(all_rows, 0) AS file_rows,
    coalesce(new_rows, 0) AS unloaded_rows
FROM files FULL JOIN announced USING (file_name)
