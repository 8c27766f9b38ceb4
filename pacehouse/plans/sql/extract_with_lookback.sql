SELECT records.* EXCLUDE (fetched_at, missing_fields), start_datetime <= mark AS recovered
FROM {{flat_records}} AS records
JOIN {{readable_marks}} USING (athlete_id)
WHERE missing_fields IS NULL AND start_datetime > mark - INTERVAL 168 HOURS AND id NOT IN (SELECT id FROM activities)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    fetched_at DESC, distance DESC, time DESC, elevation_high DESC, elevation_low DESC, elevation_gain DESC,
    average_speed DESC, maximum_speed DESC, start_latitude DESC, start_longitude DESC, end_latitude DESC,
    end_longitude DESC, average_cadence DESC, start_datetime DESC, end_datetime DESC, athlete_id DESC
) = 1
