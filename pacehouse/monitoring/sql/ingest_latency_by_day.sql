WITH first_fetches AS (
    SELECT
        timezone('UTC', fetched_at)::DATE AS day,
        (epoch_us(fetched_at) - epoch_us(end_datetime)) / 1e6 AS latency
    FROM {{flat_records}}
    WHERE id IS NOT NULL AND start_datetime IS NOT NULL AND time > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, end_datetime) = 1
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY day ORDER BY latency) AS share FROM first_fetches
)
SELECT
    day,
    count(*) AS arrivals,
    count(*) FILTER (latency > 86400) AS late_arrivals,
    min(latency) FILTER (share >= 0.5) AS p50_seconds,
    min(latency) FILTER (share >= 0.95) AS p95_seconds,
    max(latency) AS max_seconds
FROM ranked
GROUP BY day
