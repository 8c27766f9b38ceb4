WITH table_rows AS (SELECT *, NULL AS part FROM {{load_staged_files}})
SELECT * EXCLUDE (part) FROM {{week_and_month_summary}}
