SELECT
    message_id, calls.athlete_id, object_id, published_at,
    min(records.fetched_at) AS fetched_at,
    (epoch_us(min(records.fetched_at)) - epoch_us(published_at)) / 1e6 AS wait_seconds
FROM {{parsed_calls}} AS calls
LEFT JOIN raw_activities AS records
    ON records.athlete_id = calls.athlete_id AND id = object_id
    AND records.fetched_at BETWEEN published_at - INTERVAL 60 SECONDS AND published_at + INTERVAL 3600 SECONDS
WHERE object_type = 'activity' AND aspect_type = 'create' AND object_id IS NOT NULL
GROUP BY message_id, calls.athlete_id, object_id, published_at
