-- The records after each athlete's mark, and whether their id is new to the activity table.
SELECT records.*, NOT EXISTS (SELECT 1 FROM activities WHERE activities.id = records.id) AS is_new
FROM {{flat_records}} AS records
JOIN {{readable_marks}} USING (athlete_id)
WHERE start_datetime > mark
