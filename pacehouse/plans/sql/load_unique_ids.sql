SELECT *, count(*) OVER (PARTITION BY id) AS staged_copies
FROM staged_activities ANTI JOIN activities USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    file_name, distance DESC, time DESC, elevation_high DESC, elevation_low DESC, elevation_gain DESC,
    average_speed DESC, maximum_speed DESC, start_latitude DESC, start_longitude DESC, end_latitude DESC,
    end_longitude DESC, average_cadence DESC, start_datetime DESC, end_datetime DESC, athlete_id DESC
) = 1
