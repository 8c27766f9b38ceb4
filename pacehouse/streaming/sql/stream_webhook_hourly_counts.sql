SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', published_at))) AS hour_start,
    CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN aspect_type IN ('create', 'update', 'delete') THEN aspect_type
        ELSE 'other'
    END AS kind,
    count(*) AS messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM {{parsed_calls}})
GROUP BY hour_start, kind
