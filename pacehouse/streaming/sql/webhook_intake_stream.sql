SELECT message_id, athlete_id, published_at, octet_length(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM webhook_events
