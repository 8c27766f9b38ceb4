WITH measures AS (
    SELECT year(timezone('UTC', start_datetime))::INTEGER AS year, * REPLACE (time::DOUBLE AS time) FROM activities
)
SELECT
    year, column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = 0) AS zero_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value
FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    distance, time, elevation_high, elevation_low, elevation_gain, average_speed, maximum_speed,
    start_latitude, start_longitude, end_latitude, end_longitude, average_cadence
))
GROUP BY year, column_name
