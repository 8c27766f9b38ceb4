-- Every webhook row with the payload's fields, each null unless it has the expected JSON type.
WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM webhook_events
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM texts
)
SELECT
    message_id, athlete_id, published_at, payload,
    doc IS NOT NULL AS well_formed,
    if(json_type(doc, '$.object_type') = 'VARCHAR', doc ->> '$.object_type', NULL) AS object_type,
    if(json_type(doc, '$.aspect_type') = 'VARCHAR', doc ->> '$.aspect_type', NULL) AS aspect_type,
    if(json_type(doc, '$.object_id') LIKE '%BIGINT', try_cast(doc ->> '$.object_id' AS BIGINT), NULL) AS object_id,
    if(json_type(doc, '$.event_time') LIKE '%BIGINT', try_cast(doc ->> '$.event_time' AS BIGINT), NULL)
        AS event_seconds,
    try(to_timestamp(event_seconds)) AS event_time,
    if(json_type(doc, '$.updates.title') = 'VARCHAR', doc ->> '$.updates.title', NULL) AS new_title,
    if(json_type(doc, '$.updates.type') = 'VARCHAR', doc ->> '$.updates.type', NULL) AS new_type,
    if(json_type(doc, '$.updates.authorized') = 'VARCHAR', doc ->> '$.updates.authorized', NULL) AS authorized
FROM objects
