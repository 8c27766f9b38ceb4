WITH deletions AS (
    SELECT object_id AS id, athlete_id FROM {{parsed_calls}} WHERE object_type = 'activity' AND aspect_type = 'delete'
)
SELECT * FROM activities ANTI JOIN deletions USING (id, athlete_id)
