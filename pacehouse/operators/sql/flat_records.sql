-- Every source record in the activity layout, with its fetch time and the required fields it lacks.
SELECT
    id,
    distance,
    nullif(elapsed_time, 0)::BIGINT AS time,
    elev_high AS elevation_high,
    elev_low AS elevation_low,
    total_elevation_gain AS elevation_gain,
    average_speed,
    max_speed AS maximum_speed,
    start_latlng.lat AS start_latitude,
    start_latlng.lon AS start_longitude,
    end_latlng.lat AS end_latitude,
    end_latlng.lon AS end_longitude,
    average_cadence,
    start_date AS start_datetime,
    start_date + to_seconds(nullif(elapsed_time, 0)) AS end_datetime,
    athlete_id,
    fetched_at,
    nullif(concat_ws(',',
        if(start_date IS NULL, 'start_date', NULL),
        if(elapsed_time IS NULL, 'elapsed_time', NULL),
        if(id IS NULL, 'id', NULL),
        if(distance IS NULL, 'distance', NULL),
        if(total_elevation_gain IS NULL, 'total_elevation_gain', NULL),
        if(average_speed IS NULL, 'average_speed', NULL),
        if(max_speed IS NULL, 'max_speed', NULL)
    ), '') AS missing_fields
FROM raw_activities
