WITH latest AS (
    SELECT *, id IN (SELECT id FROM activities) AS is_stored
    FROM {{flat_records}}
    WHERE missing_fields IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, start_datetime DESC, distance DESC) = 1
)
SELECT
    date_trunc('month', timezone('UTC', start_datetime))::DATE AS month,
    count(*) AS source_ids,
    count(*) FILTER (is_stored) AS already_stored,
    count(*) FILTER (NOT is_stored) AS appended,
    coalesce(sum(distance) FILTER (NOT is_stored), 0) AS appended_distance_m
FROM latest
GROUP BY month
