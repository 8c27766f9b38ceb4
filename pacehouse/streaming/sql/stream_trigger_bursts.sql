WITH gaps AS (
    SELECT
        athlete_id, published_at,
        epoch_us(published_at) - lag(epoch_us(published_at)) OVER (PARTITION BY athlete_id ORDER BY published_at) AS gap
    FROM (SELECT DISTINCT message_id, athlete_id, published_at FROM webhook_events)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600e6) OVER (PARTITION BY athlete_id ORDER BY published_at) AS burst FROM gaps
)
SELECT athlete_id, min(published_at) AS first_published_at, max(published_at) AS last_published_at, count(*) AS messages
FROM numbered
GROUP BY athlete_id, burst
