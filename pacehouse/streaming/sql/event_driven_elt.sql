WITH staged AS (
    SELECT * EXCLUDE (file_name) FROM {{extract_increment}} SEMI JOIN webhook_events USING (athlete_id)
), table_rows AS (
    SELECT *, NULL AS part FROM (SELECT * FROM activities UNION ALL SELECT * FROM staged)
)
SELECT * EXCLUDE (part) FROM {{week_and_month_summary}}
