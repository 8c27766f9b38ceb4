WITH source AS (
    SELECT * FROM {{flat_records}}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        fetched_at DESC, distance DESC, time DESC, elevation_gain DESC, start_datetime DESC
    ) = 1
), compared AS (
    SELECT
        coalesce(source.id, kept.id) AS id,
        count(source.id) AS source_rows,
        count(kept.id) AS stored_rows,
        concat_ws(',',
            if(bool_or(source.distance IS DISTINCT FROM kept.distance), 'distance', NULL),
            if(bool_or(source.time IS DISTINCT FROM kept.time), 'time', NULL),
            if(bool_or(source.elevation_gain IS DISTINCT FROM kept.elevation_gain), 'elevation_gain', NULL),
            if(bool_or(source.start_datetime IS DISTINCT FROM kept.start_datetime), 'start_datetime', NULL)
        ) AS mismatches
    FROM source FULL JOIN activities AS kept ON source.id = kept.id
    GROUP BY 1
)
SELECT
    id,
    CASE
        WHEN stored_rows = 0 THEN 'source_only'
        WHEN source_rows = 0 THEN 'table_only'
        WHEN mismatches != '' THEN 'different'
        ELSE 'same'
    END AS status,
    stored_rows,
    if(status = 'different', mismatches, NULL) AS differing
FROM compared
