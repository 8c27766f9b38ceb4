WITH windows AS (SELECT unnest([1, 24, 168, 720, 2160, 8760]) AS lookback_hours), passed AS (
    SELECT
        *,
        missing_fields IS NULL AND id NOT IN (SELECT id FROM activities UNION SELECT id FROM staged_activities)
            AS is_recoverable
    FROM {{flat_records}} JOIN {{readable_marks}} USING (athlete_id)
    WHERE start_datetime <= mark
)
SELECT
    lookback_hours,
    count(start_datetime) AS rows_reread,
    count(DISTINCT id) FILTER (is_recoverable) AS ids_recovered,
    (SELECT count(DISTINCT id) FROM passed WHERE is_recoverable) - ids_recovered AS ids_still_missed
FROM windows LEFT JOIN passed ON start_datetime > mark - to_hours(lookback_hours)
GROUP BY lookback_hours
