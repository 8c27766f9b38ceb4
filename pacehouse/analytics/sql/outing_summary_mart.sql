WITH table_rows AS (
    SELECT *, NULL AS part
    FROM activities
    WHERE id NOT IN (SELECT id FROM {{double_recording_clusters}} WHERE id != cluster_id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY distance DESC, time DESC, elevation_gain DESC, start_datetime DESC
    ) = 1
)
SELECT * EXCLUDE (part) FROM {{week_and_month_summary}}
