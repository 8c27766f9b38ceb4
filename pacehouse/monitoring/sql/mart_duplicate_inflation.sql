WITH table_rows AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_datetime, distance DESC) > 1 AS is_surplus
    FROM activities
), placed AS (
    SELECT *, unnest([week, month]) AS period, unnest(['Weekly', 'Monthly']) AS granularity FROM {{rounded_rows}}
)
SELECT
    period, granularity,
    count(*) AS total_runs,
    count(*) FILTER (is_surplus) AS surplus_runs,
    coalesce(sum(km), 0)::DOUBLE AS total_km,
    coalesce(sum(km) FILTER (is_surplus), 0)::DOUBLE AS surplus_km
FROM placed
GROUP BY period, granularity
