SELECT
    athlete_id, id,
    min(records.start_date) AS start_date,
    min(fetched_at) AS first_fetched_at,
    (epoch_us(mark) - epoch_us(min(records.start_date))) / 1e6 AS seconds_behind_mark
FROM raw_activities AS records
JOIN {{readable_marks}} USING (athlete_id)
ANTI JOIN (SELECT id FROM activities UNION SELECT id FROM staged_activities) USING (id)
WHERE id IS NOT NULL AND records.start_date <= mark
GROUP BY athlete_id, id, mark
