SELECT
    athlete_id, sha256(payload) AS payload_sha256, message_id, published_at,
    count(*) OVER same_call AS deliveries,
    max(published_at) OVER same_call AS last_published_at
FROM webhook_events
WHERE payload IS NOT NULL
WINDOW same_call AS (PARTITION BY athlete_id, payload)
QUALIFY row_number() OVER (same_call ORDER BY published_at, message_id) = 1
