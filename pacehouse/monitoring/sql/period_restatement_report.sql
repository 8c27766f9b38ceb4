WITH table_rows AS (SELECT * FROM {{flat_records}} WHERE missing_fields IS NULL), placed AS (
    SELECT *, unnest(['Weekly', 'Monthly']) AS granularity, unnest([week, month]) AS own_period FROM {{rounded_rows}}
), moments AS (
    SELECT DISTINCT
        granularity, own_period AS period, unnest([true, false]) AS is_now,
        own_period + if(granularity = 'Weekly', INTERVAL 7 DAY, INTERVAL 1 MONTH) AS closes
    FROM placed
), members AS (
    SELECT period, granularity, is_now, id, km
    FROM moments JOIN placed USING (granularity)
    WHERE is_now OR timezone('UTC', fetched_at) < closes
    QUALIFY own_period = period AND 1 = row_number() OVER (
        PARTITION BY period, granularity, is_now, id ORDER BY fetched_at DESC, start_datetime DESC, distance DESC
    )
)
SELECT
    period, granularity,
    count(closing.km) AS runs_at_close, coalesce(sum(closing.km), 0)::DOUBLE AS km_at_close,
    count(latest.km) AS runs_now, coalesce(sum(latest.km), 0)::DOUBLE AS km_now,
    coalesce(sum(latest.km) FILTER (closing.km IS NULL), 0)::DOUBLE AS added_km,
    coalesce(sum(closing.km) FILTER (latest.km IS NULL), 0)::DOUBLE AS removed_km,
    coalesce(sum(latest.km - closing.km), 0)::DOUBLE AS edited_km
FROM (FROM members WHERE is_now) AS latest
FULL JOIN (FROM members WHERE NOT is_now) AS closing USING (period, granularity, id)
GROUP BY period, granularity
