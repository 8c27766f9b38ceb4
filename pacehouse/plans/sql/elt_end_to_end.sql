WITH table_rows AS (
    SELECT *, NULL AS part
    FROM (SELECT * FROM activities UNION ALL SELECT * EXCLUDE (file_name) FROM {{extract_increment}})
)
SELECT * EXCLUDE (part) FROM {{week_and_month_summary}}
