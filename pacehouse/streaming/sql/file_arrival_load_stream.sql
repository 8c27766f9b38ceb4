WITH notices AS (
    SELECT DISTINCT *, bucket IS NOT NULL AND name IS NOT NULL AS is_valid FROM file_events
), offered AS (
    SELECT
        event_id,
        id NOT IN (SELECT id FROM activities)
            AND rank() OVER (PARTITION BY id ORDER BY arrived_at, event_id) = 1 AS is_appended
    FROM notices JOIN staged_activities ON is_valid AND name = file_name
), counted AS (
    SELECT event_id, name, is_valid, count(is_appended) AS rows_read, count(*) FILTER (is_appended) AS rows_appended
    FROM notices LEFT JOIN offered USING (event_id)
    GROUP BY event_id, name, is_valid
)
SELECT
    event_id, name,
    CASE
        WHEN NOT is_valid THEN 'rejected'
        WHEN rows_read = 0 THEN 'missing_file'
        WHEN rows_appended > 0 THEN 'appended'
        ELSE 'nothing_new'
    END AS status,
    rows_read, rows_appended
FROM counted
