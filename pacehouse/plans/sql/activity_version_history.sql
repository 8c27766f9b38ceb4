WITH fetches AS (
    SELECT id, fetched_at, struct_pack(distance, elapsed_time, total_elevation_gain, name, sport_type) AS tracked
    FROM raw_activities
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY
        distance DESC, elapsed_time DESC, total_elevation_gain DESC, name DESC, sport_type DESC
    ) = 1
), changes AS (
    SELECT * FROM fetches QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY fetched_at)
)
SELECT
    id,
    row_number() OVER in_order::INTEGER AS version,
    fetched_at AS valid_from,
    lead(fetched_at) OVER in_order AS valid_to,
    tracked.*
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at)
