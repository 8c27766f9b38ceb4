WITH sound AS (
    SELECT * FROM {{fetched_batches}} QUALIFY count(missing_fields) OVER (PARTITION BY athlete_id) = 0
)
SELECT
    * EXCLUDE (fetched_at, missing_fields, is_new),
    athlete_id || strftime(
        timezone('UTC', max(end_datetime) OVER (PARTITION BY athlete_id)), '/activity_%Y-%m-%d_%H-%M-%S.parquet'
    ) AS file_name
FROM sound
WHERE is_new
QUALIFY file_name IS NOT NULL
