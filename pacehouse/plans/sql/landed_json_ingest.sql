WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS doc
    FROM landed_lines
), expected (allowed_types, paths) AS (
    VALUES
        ('U?BIGINT', ['id', 'elapsed_time']),
        ('U?BIGINT|DOUBLE', [
            'distance', 'elev_high', 'elev_low', 'total_elevation_gain', 'average_speed', 'max_speed',
            'average_cadence', 'start_latlng.lat', 'start_latlng.lon', 'end_latlng.lat', 'end_latlng.lon'
        ]),
        ('OBJECT', ['start_latlng', 'end_latlng']),
        ('VARCHAR', ['start_date', 'name', 'sport_type'])
), checked AS (
    SELECT
        line_id, athlete_id,
        CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN EXISTS (
                SELECT 1 FROM (SELECT allowed_types, unnest(paths) AS path FROM expected)
                WHERE NOT regexp_full_match(json_type(doc, '$.' || path), 'NULL|' || allowed_types)
            ) THEN 'malformed'
            WHEN (doc ->> 'id') IS NOT NULL AND try_cast(doc ->> 'id' AS BIGINT) IS NULL THEN 'malformed'
            WHEN (doc ->> 'elapsed_time') IS NOT NULL AND try_cast(doc ->> 'elapsed_time' AS INTEGER) IS NULL
                THEN 'malformed'
            WHEN (doc ->> 'start_date') IS NOT NULL AND try_cast(doc ->> 'start_date' AS TIMESTAMPTZ) IS NULL
                THEN 'malformed'
            WHEN NOT regexp_full_match(doc ->> 'start_date', '[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN 'malformed'
            WHEN list_count(doc ->> [
                'id', 'distance', 'elapsed_time', 'total_elevation_gain', 'average_speed', 'max_speed', 'start_date'
            ]) < 7 THEN 'incomplete'
            ELSE 'ok'
        END AS status,
        doc
    FROM objects
)
SELECT
    line_id, status,
    (doc ->> 'id')::BIGINT AS id,
    (doc ->> 'distance')::DOUBLE AS distance,
    nullif((doc ->> 'elapsed_time')::BIGINT, 0) AS time,
    (doc ->> 'elev_high')::DOUBLE AS elevation_high,
    (doc ->> 'elev_low')::DOUBLE AS elevation_low,
    (doc ->> 'total_elevation_gain')::DOUBLE AS elevation_gain,
    (doc ->> 'average_speed')::DOUBLE AS average_speed,
    (doc ->> 'max_speed')::DOUBLE AS maximum_speed,
    (doc ->> '$.start_latlng.lat')::DOUBLE AS start_latitude,
    (doc ->> '$.start_latlng.lon')::DOUBLE AS start_longitude,
    (doc ->> '$.end_latlng.lat')::DOUBLE AS end_latitude,
    (doc ->> '$.end_latlng.lon')::DOUBLE AS end_longitude,
    (doc ->> 'average_cadence')::DOUBLE AS average_cadence,
    (doc ->> 'start_date')::TIMESTAMPTZ AS start_datetime,
    start_datetime + to_seconds(time) AS end_datetime,
    athlete_id
FROM (SELECT * REPLACE (if(status = 'ok', doc, NULL) AS doc) FROM checked)
