WITH verdicts AS (
    SELECT id, MAP {
        'repeated_id': count(*) OVER (PARTITION BY id) > 1,
        'missing_required':
            list_count([distance, elevation_gain, average_speed, maximum_speed]) < 4 OR start_datetime IS NULL,
        'missing_time': time IS NULL,
        'negative_measure': least(distance, time, elevation_gain) < 0,
        'end_mismatch': epoch_us(end_datetime) IS DISTINCT FROM epoch_us(start_datetime) + time::HUGEINT * 1000000,
        'elevation_order': elevation_high < elevation_low,
        'speed_order': maximum_speed < average_speed,
        'coordinate_range': greatest(abs(start_latitude), abs(end_latitude)) > 90
            OR greatest(abs(start_longitude), abs(end_longitude)) > 180
    } AS broken
    FROM activities
), rules AS (
    SELECT unnest([
        'repeated_id', 'missing_required', 'missing_time', 'negative_measure', 'end_mismatch', 'elevation_order',
        'speed_order', 'coordinate_range'
    ]) AS rule
)
SELECT
    rule,
    count(id) AS failing_rows,
    count(DISTINCT id) AS failing_ids,
    (SELECT count(*) FROM activities) AS checked_rows
FROM rules LEFT JOIN verdicts ON broken[rule]
GROUP BY rule
