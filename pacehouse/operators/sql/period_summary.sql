-- The summary of the enclosing statement's table_rows for every granularity, split by their column "part".
WITH placed AS (
    SELECT
        *,
        unnest(['Daily', 'Weekly', 'Monthly', 'Quarterly', 'Yearly', 'All']) AS granularity,
        unnest([day, week, month, date_trunc('quarter', day)::DATE, date_trunc('year', day)::DATE, NULL]) AS period
    FROM {{rounded_rows}}
)
SELECT
    part, period, granularity,
    sum(km)::DOUBLE AS total_distance_km,
    sum(climb_km)::DOUBLE AS total_elevation_gain_km,
    count(*) AS total_runs,
    CASE WHEN sum(km) > 0
        THEN sign(sum(minutes)) * ((20000 * abs(sum(minutes)) + 100 * sum(km))::HUGEINT // (200 * sum(km))::HUGEINT)
        ELSE 0
    END / 100 AS average_pace_mins_per_km,
    count(DISTINCT athlete_id) AS active_athletes
FROM placed
GROUP BY part, period, granularity
