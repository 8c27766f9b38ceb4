WITH batches AS (
    SELECT
        athlete_id,
        count(*) AS fetched,
        count(missing_fields) AS bad_rows,
        count(*) FILTER (is_new) AS new_rows,
        max(end_datetime) FILTER (is_new) AS last_end
    FROM {{fetched_batches}}
    GROUP BY athlete_id
)
SELECT
    athlete_id,
    CASE
        WHEN mark IS NULL THEN 'no_state'
        WHEN bad_rows > 0 THEN 'invalid'
        WHEN coalesce(new_rows, 0) = 0 THEN 'nothing_new'
        WHEN last_end IS NULL THEN 'no_end_time'
        ELSE 'staged'
    END AS status,
    coalesce(fetched, 0) AS rows_fetched,
    if(status = 'staged', new_rows, 0) AS rows_staged,
    strftime(timezone('UTC', if(status = 'staged', last_end, mark)), '%Y-%m-%dT%H:%M:%S+00:00') AS last_activity_dt
FROM (SELECT athlete_id FROM sync_states UNION SELECT athlete_id FROM raw_activities)
LEFT JOIN {{readable_marks}} USING (athlete_id)
LEFT JOIN batches USING (athlete_id)
