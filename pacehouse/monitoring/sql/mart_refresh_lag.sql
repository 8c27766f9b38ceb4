WITH notices AS (
    SELECT DISTINCT event_id, arrived_at FROM file_events WHERE bucket IS NOT NULL AND name IS NOT NULL
), triggers AS (
    SELECT min(event_id) AS trigger_event_id, logged_at AS triggered_at FROM {{completed_loads}} GROUP BY logged_at
)
SELECT *, (epoch_us(triggered_at) - epoch_us(arrived_at)) / 1e6 AS lag_seconds
FROM notices ASOF LEFT JOIN triggers ON arrived_at <= triggered_at
