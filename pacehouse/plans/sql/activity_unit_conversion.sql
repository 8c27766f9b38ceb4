WITH table_rows AS (SELECT * FROM activities)
SELECT
    id AS activity_id,
    km::DOUBLE AS distance_km,
    minutes::DOUBLE AS elapsed_time_mins,
    climb_km::DOUBLE AS elevation_gain_km,
    day AS activity_date
FROM {{rounded_rows}}
