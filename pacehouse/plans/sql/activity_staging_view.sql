SELECT id AS activity_id, distance, time, elevation_gain, average_speed, start_datetime FROM activities
