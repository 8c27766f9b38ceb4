WITH faults AS (
    SELECT
        *,
        split_part(missing_fields, ',', 1) AS field,
        list_position(['elapsed_time', 'id', 'distance', 'total_elevation_gain', 'average_speed', 'max_speed'], field)
            AS field_rank
    FROM {{fetched_batches}}
)
SELECT
    athlete_id,
    count(*) OVER batch AS batch_rows,
    count(missing_fields) OVER batch AS bad_rows,
    count(*) FILTER (missing_fields IS NULL AND is_new) OVER batch AS rows_held_back,
    start_datetime AS first_bad_start,
    id AS first_bad_id,
    field AS first_bad_field
FROM faults
WINDOW batch AS (PARTITION BY athlete_id)
QUALIFY bad_rows > 0
    AND row_number() OVER (batch ORDER BY missing_fields IS NULL, start_datetime, id NULLS FIRST, field_rank) = 1
