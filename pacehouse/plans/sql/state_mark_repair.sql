WITH latest AS (SELECT athlete_id, max(end_datetime) AS table_mark FROM activities GROUP BY athlete_id)
SELECT
    athlete_id,
    mark AS state_mark,
    table_mark,
    CASE
        WHEN mark IS NULL THEN 'no_state'
        WHEN table_mark IS NULL THEN 'no_rows'
        WHEN mark < table_mark THEN 'behind'
        WHEN mark > table_mark THEN 'ahead'
        ELSE 'equal'
    END AS status,
    (epoch_us(mark) - epoch_us(table_mark)) / 1e6 AS gap_seconds,
    coalesce(table_mark, mark) AS repaired_mark
FROM (SELECT athlete_id FROM sync_states UNION SELECT athlete_id FROM activities)
LEFT JOIN {{readable_marks}} USING (athlete_id)
LEFT JOIN latest USING (athlete_id)
