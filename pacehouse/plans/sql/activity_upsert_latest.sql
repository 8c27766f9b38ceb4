WITH latest AS (
    SELECT * EXCLUDE (fetched_at, missing_fields)
    FROM {{flat_records}}
    WHERE missing_fields IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        fetched_at DESC, distance DESC, time DESC, elevation_high DESC, elevation_low DESC, elevation_gain DESC,
        average_speed DESC, maximum_speed DESC, start_latitude DESC, start_longitude DESC, end_latitude DESC,
        end_longitude DESC, average_cadence DESC, start_datetime DESC, end_datetime DESC, athlete_id DESC
    ) = 1
)
SELECT
    *,
    CASE
        WHEN id NOT IN (SELECT id FROM activities) THEN 'inserted'
        WHEN id IN (SELECT id FROM (SELECT * FROM activities EXCEPT SELECT * FROM latest)) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM latest
UNION ALL
SELECT *, 'kept' FROM activities ANTI JOIN latest USING (id)
