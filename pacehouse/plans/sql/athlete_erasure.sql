WITH revoked AS (
    SELECT athlete_id, min(published_at) AS revoked_at
    FROM {{parsed_calls}}
    WHERE object_type = 'athlete' AND authorized = 'false'
    GROUP BY athlete_id
), owners AS (
    SELECT athlete_id, 'raw_activities' AS table_name FROM raw_activities
    UNION ALL SELECT athlete_id, 'activities' FROM activities
    UNION ALL SELECT athlete_id, 'staged_activities' FROM staged_activities
    UNION ALL SELECT athlete_id, 'sync_states' FROM sync_states
    UNION ALL SELECT athlete_id, 'webhook_events' FROM webhook_events
    UNION ALL SELECT athlete_id, 'landed_lines' FROM landed_lines
    UNION ALL SELECT athlete_id, 'legacy_files' FROM legacy_files
), entries AS (
    SELECT *, unnest([
        'raw_activities', 'activities', 'staged_activities', 'sync_states', 'webhook_events', 'landed_lines',
        'legacy_files'
    ]) AS table_name
    FROM revoked
)
SELECT athlete_id, table_name, count(owners.athlete_id) AS rows_removed, revoked_at
FROM entries LEFT JOIN owners USING (athlete_id, table_name)
GROUP BY athlete_id, table_name, revoked_at
