SELECT
    athlete_id, object_id,
    CASE
        WHEN bool_or(aspect_type = 'delete') THEN 'deleted'
        WHEN bool_or(aspect_type = 'update') THEN 'updated'
        ELSE 'created'
    END AS status,
    min(event_time) FILTER (aspect_type = 'create') AS created_at,
    min(event_time) FILTER (aspect_type = 'delete') AS deleted_at,
    max(event_time) AS last_event_at,
    last(new_title ORDER BY event_seconds, message_id) FILTER (aspect_type = 'update' AND new_title IS NOT NULL)
        AS title
FROM {{parsed_calls}}
WHERE object_type = 'activity' AND aspect_type IN ('create', 'update', 'delete')
    AND object_id IS NOT NULL AND event_seconds IS NOT NULL
GROUP BY athlete_id, object_id
