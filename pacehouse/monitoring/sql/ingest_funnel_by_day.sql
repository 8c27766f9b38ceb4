WITH progress AS (
    SELECT
        timezone('UTC', min(published_at))::DATE AS day,
        CASE
            WHEN object_id IN (SELECT id FROM activities) THEN 'stored'
            WHEN object_id IN (SELECT id FROM staged_activities) THEN 'staged'
            WHEN object_id IN (SELECT id FROM raw_activities) THEN 'fetched'
            ELSE 'lost'
        END AS stage
    FROM {{parsed_calls}}
    WHERE object_type = 'activity' AND aspect_type = 'create' AND object_id IS NOT NULL
    GROUP BY object_id
)
SELECT
    day,
    count(*) AS announced,
    count(*) FILTER (stage = 'stored') AS stored,
    count(*) FILTER (stage = 'staged') AS staged,
    count(*) FILTER (stage = 'fetched') AS fetched,
    count(*) FILTER (stage = 'lost') AS lost
FROM progress
GROUP BY day
