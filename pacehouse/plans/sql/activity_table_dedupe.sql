SELECT activities.*, count(*) OVER same_id AS copies, count(DISTINCT activities) OVER same_id AS versions
FROM activities
WINDOW same_id AS (PARTITION BY id)
QUALIFY row_number() OVER (same_id ORDER BY
    list_count([
        distance, time, elevation_high, elevation_low, elevation_gain, average_speed, maximum_speed, start_latitude,
        start_longitude, end_latitude, end_longitude, average_cadence, epoch(start_datetime), epoch(end_datetime)
    ]) DESC,
    distance DESC, time DESC, elevation_high DESC, elevation_low DESC, elevation_gain DESC,
    average_speed DESC, maximum_speed DESC, start_latitude DESC, start_longitude DESC, end_latitude DESC,
    end_longitude DESC, average_cadence DESC, start_datetime DESC, end_datetime DESC, athlete_id DESC
) = 1
